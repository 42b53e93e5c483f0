"""DuckDB reference SQL for the expected output of streaming jobs after a full table replay."""

from sluicebox.plans.clustering_sql import FIRST_ITERATION
from sluicebox.plans.feed_sql import (
    TAGS,
    TEXT_LENGTH,
    bloom_fill_ctes,
    top_tags_sql,
    matched_topics_sql,
)
from sluicebox.plans.itemsets_sql import WATCHED, itemset_support_sql
from sluicebox.plans.loading_sql import BASKET_LINES, RATING_LINES
from sluicebox.plans.recommenders_sql import ITEM_MODEL

STREAM_RESERVOIR_REPORT = f"""
WITH {TAGS},
kept AS (FROM posts WHERE len({matched_topics_sql("['anime', 'manga', 'cartoons']")}) > 0),
drawn AS (SELECT 0 AS everything, * FROM kept ORDER BY md5('42:' || arrival_id) LIMIT 100)
SELECT (SELECT count(*) FROM kept) AS seen,
       coalesce(list(arrival_id ORDER BY arrival_id), []) AS sample_ids,
       coalesce((SELECT top_tags FROM {top_tags_sql("drawn", "everything")}), []) AS top_tags,
       avg({TEXT_LENGTH}) AS avg_length
FROM drawn"""

STREAM_RESERVOIR_BY_LANGUAGE = """
SELECT arrival_id, post_id, lang,
       row_number() OVER (PARTITION BY lang ORDER BY md5('42:' || arrival_id))::INT AS pos,
       count(*) OVER (PARTITION BY lang) AS seen
FROM posts QUALIFY pos <= 100"""

STREAM_BLOOM_AUDIT = f"""
WITH kept AS (
    FROM posts WHERE len({matched_topics_sql("['anime', 'manga', 'cartoons', 'tv', 'books']")}) > 0
),
tags AS (WITH {TAGS} FROM tags SEMI JOIN kept USING (arrival_id)),
{bloom_fill_ctes("VALUES (1000000, 3, 1)")}
SELECT count(*) AS occurrences, count(DISTINCT tag) AS distinct_tags,
       count(*) FILTER ((filled_at < seq) = (first_seq < seq)) AS correct,
       occurrences - correct AS incorrect,
       count(*) FILTER (first_seq < seq AND filled_at >= seq) AS false_negatives,
       incorrect / nullif(occurrences, 0) AS error_ratio,
       incorrect / nullif(distinct_tags, 0) AS fp_rate
FROM tags JOIN fill_times USING (tag)"""

STREAM_BLOOM_SEEN_BEFORE = f"""
WITH {TAGS}, {bloom_fill_ctes("VALUES (1000000, 3, 16), (4096, 3, 16)")}
SELECT arrival_id, tag_pos, tag, shard,
       bool_or(filter_bits = 1000000 AND filled_at < seq) AS predicted,
       bool_or(filter_bits = 4096 AND filled_at < seq) AS predicted_small
FROM tags JOIN fill_times USING (tag) GROUP BY ALL"""

STREAM_POST_LANDING = """
SELECT post_id, arrival_id, ts, text, hashtags, count(*) OVER (PARTITION BY post_id) AS deliveries
FROM posts QUALIFY arrival_id = min(arrival_id) OVER (PARTITION BY post_id)"""

STREAM_INTERVAL_COUNTS = """
SELECT interval_start, count(*) AS deliveries,
       coalesce(sum(list_count(hashtags)), 0)::BIGINT AS tags,
       (sum(count(*)) OVER (ORDER BY interval_start))::BIGINT AS seen
FROM (SELECT *, to_timestamp(floor(epoch(received_at) / 10) * 10) AS interval_start FROM posts)
GROUP BY 1"""

STREAM_FIRST_SEEN_HASHTAGS = f"""
WITH {TAGS}
SELECT tag, min(arrival_id) AS first_arrival_id, arg_min(post_id, seq) AS first_post_id,
       arg_min(received_at, seq) AS first_received_at, count(*) AS occurrences
FROM tags JOIN posts USING (arrival_id) GROUP BY tag"""

STREAM_TRENDING_HASHTAGS = f"""
WITH {TAGS},
counts AS (
    SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start, tag, count(*) AS occurrences
    FROM tags JOIN posts USING (arrival_id)
    WHERE epoch_us(received_at) - epoch_us(ts) <= 3600000000 GROUP BY ALL
)
SELECT hour_start,
       row_number() OVER (PARTITION BY hour_start ORDER BY occurrences DESC, tag)::INT AS pos,
       tag, occurrences
FROM counts QUALIFY pos <= 5"""

STREAM_RATING_MEANS = f"""
WITH {RATING_LINES}
SELECT business_id, count(*) AS ratings, avg(stars) AS mean_stars,
       if(count(*) = 1, (avg(stars) + (SELECT avg(stars) FROM latest_lines)) / 2, avg(stars))
           AS shrunk_mean
FROM latest_lines GROUP BY 1"""

STREAM_ITEM_CF_SCORING = f"""
WITH {ITEM_MODEL} SELECT user_id, business_id, prediction, neighbours, requests FROM predictions"""

STREAM_WATCHED_SUPPORT = f"""
WITH {BASKET_LINES}, {WATCHED}
SELECT set_id, support, (SELECT count(DISTINCT review) FROM delivered_pairs) AS baskets
FROM watched JOIN {itemset_support_sql("watched", "delivered_pairs")} USING (words)"""

STREAM_CLUSTER_ERRORS = f"""
WITH {FIRST_ITERATION}
SELECT cluster_id, count(doc_id) AS size, coalesce(sum(dist2), 0) AS error,
       (SELECT coalesce(sum(dist2), 0) FROM assigned_1) AS wsse
FROM (SELECT DISTINCT cluster_id FROM start_centroids) LEFT JOIN assigned_1 USING (cluster_id)
GROUP BY 1"""
