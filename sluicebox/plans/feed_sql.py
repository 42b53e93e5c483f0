"""DuckDB SQL for the batch queries on the post feed."""


def seeded_hash_sql(seed_expr: str) -> str:
    """Build an expression for the 60-bit hash of ``tag``, seeded with ``seed_expr``."""
    return f"('0x' || md5({seed_expr} || ':' || tag)[:15])::BIGINT"


def matched_topics_sql(topics_expr: str) -> str:
    """Build an expression for the sorted words of ``text`` found in the list ``topics_expr``."""
    words = r"regexp_extract_all(text, '[\p{L}\p{N}_]+')"
    lowercase_words = (
        f"[lower(w) FOR w IN {words} IF regexp_full_match(w, '[A-Za-z]+')]"
    )
    return f"list_sort(list_intersect({lowercase_words}, {topics_expr}))"


def top_tags_sql(sample_relation: str, group_key: str) -> str:
    """Build a subquery for the five most frequent tags per ``group_key`` in ``sample_relation``."""
    return f"""(
    SELECT {group_key}, list(tag || ':' || n ORDER BY n DESC, tag)[:5] AS top_tags,
           list(tag ORDER BY n DESC, tag)[:5] AS names
    FROM (SELECT {group_key}, tag, count(*) AS n FROM {sample_relation} JOIN tags USING (arrival_id) GROUP BY ALL)
    GROUP BY 1
)"""


def bloom_fill_ctes(layouts_sql: str) -> str:
    """Build CTEs for the earliest ``seq`` at which all of a tag's bits are set, per layout."""
    return f"""
positions AS (
    SELECT filter_bits, hashes, shards, tag, first_seq,
           ({seeded_hash_sql("0")} % shards)::INT AS shard,
           {seeded_hash_sql("seed")} % (filter_bits // shards) AS position,
           min(first_seq) OVER (PARTITION BY filter_bits, hashes, shards, shard, position) AS set_at
    FROM (SELECT tag, min(seq) AS first_seq FROM tags GROUP BY tag),
         ({layouts_sql}) layouts(filter_bits, hashes, shards)
    JOIN (VALUES (1, 69), (2, 420), (3, 1080)) seeds(number, seed) ON number <= hashes
),
fill_times AS (
    SELECT filter_bits, hashes, shards, shard, tag, first_seq, max(set_at) AS filled_at
    FROM positions GROUP BY ALL
)"""


TEXT_LENGTH = r"length(regexp_replace(text, '[\x{10000}-\x{10FFFF}]', '..', 'g'))::INT"

TAGS = """
tags AS (
    SELECT *, row_number() OVER (ORDER BY arrival_id, tag_pos) AS seq
    FROM (SELECT arrival_id, generate_subscripts(filled, 1)::INT AS tag_pos, unnest(filled) AS tag
          FROM (SELECT arrival_id, [t FOR t IN hashtags IF t IS NOT NULL] AS filled FROM posts))
)"""

TWO_FILTERS = bloom_fill_ctes("VALUES (1000000, 3, 1), (4096, 3, 1)")

TRACKED_POSTS = f"""
SELECT arrival_id, post_id,
       {matched_topics_sql("['anime', 'manga', 'cartoons', 'tv', 'books']")} AS keywords,
       {TEXT_LENGTH} AS text_length
FROM posts WHERE len(keywords) > 0"""

POST_HASHTAGS = r"""
WITH listed AS (
    SELECT arrival_id, if(hashtags IS NULL, 'text', 'feed') AS source,
           coalesce([t FOR t IN hashtags IF t IS NOT NULL], regexp_extract_all(
               text, '(?:^|[^\p{L}\p{N}_&])#([\p{L}\p{N}_]*\p{L}[\p{L}\p{N}_]*)', 1)) AS tags
    FROM posts
)
SELECT arrival_id, generate_subscripts(tags, 1)::INT AS tag_pos, unnest(tags) AS tag, source
FROM listed"""

TOP_HASHTAGS = f"""
WITH {TAGS}
SELECT row_number() OVER (ORDER BY count(*) DESC, tag)::INT AS pos, tag, count(*) AS occurrences
FROM tags GROUP BY tag QUALIFY pos <= 5"""

SEEDED_POST_SAMPLE = """
SELECT row_number() OVER (ORDER BY md5('42:' || post_id), post_id)::INT AS pos, post_id, arrival_id,
       text
FROM (FROM posts QUALIFY arrival_id = min(arrival_id) OVER (PARTITION BY post_id))
QUALIFY pos <= 100"""

RESERVOIR_REPORT_HISTORY = f"""
WITH {TAGS},
deliveries AS (
    SELECT arrival_id, to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS received_in,
           md5('42:' || arrival_id) AS draw, {TEXT_LENGTH} AS text_length
    FROM posts
),
samples AS (
    SELECT *, count(*) OVER (PARTITION BY hour_start) AS seen
    FROM (SELECT DISTINCT received_in AS hour_start FROM deliveries)
    JOIN deliveries ON received_in <= hour_start
    QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY draw) <= 100
)
SELECT hour_start, seen, count(*) FILTER (received_in = hour_start)::INT AS entered,
       coalesce(top_tags, []) AS top_tags, avg(text_length) AS avg_length
FROM samples LEFT JOIN {top_tags_sql("samples", "hour_start")} USING (hour_start) GROUP BY ALL"""

RESERVOIR_SIZE_AUDIT = f"""
WITH {TAGS},
deliveries AS (
    SELECT 0 AS everything, arrival_id, {TEXT_LENGTH} AS text_length,
           row_number() OVER (ORDER BY md5('42:' || arrival_id)) AS pos
    FROM posts
),
samples AS (
    FROM unnest([100, 1000, 10000]) sizes(sample_size) LEFT JOIN deliveries ON pos <= sample_size
),
summaries AS (
    SELECT sample_size, count(pos) AS sampled, avg(text_length) AS avg_length
    FROM samples GROUP BY 1
)
SELECT sample_size, sampled, coalesce(top_tags, []) AS top_tags,
       coalesce(len(list_intersect(
           names, (SELECT names FROM {top_tags_sql("deliveries", "everything")}))), 0)::INT AS hits,
       avg_length, (SELECT avg(text_length) FROM deliveries) AS true_avg_length
FROM summaries LEFT JOIN {top_tags_sql("samples", "sample_size")} USING (sample_size)"""

BLOOM_FILTER_BUILD = f"""
WITH {TAGS}, {bloom_fill_ctes("VALUES (1000000, 3, 1)")}
SELECT (position // 64)::INT AS word_index,
       sum(if(position % 64 = 63, -1, 1) * (1::HUGEINT << position % 64))::BIGINT AS bits,
       count(*)::INT AS set_bits
FROM (SELECT DISTINCT position FROM positions) GROUP BY 1"""

BLOOM_SEEN_BEFORE = f"""
WITH {TAGS}, {TWO_FILTERS}
SELECT arrival_id, tag_pos, tag, first_seq < seq AS seen_before,
       bool_or(filter_bits = 1000000 AND filled_at < seq) AS predicted,
       bool_or(filter_bits = 4096 AND filled_at < seq) AS predicted_small
FROM tags JOIN fill_times USING (tag) GROUP BY ALL"""

BLOOM_RUNNING_ACCURACY = f"""
WITH {TAGS}, {TWO_FILTERS},
running AS (
    SELECT *, count(*) FILTER ((filled_at < seq) <> (first_seq < seq))
                  OVER (PARTITION BY filter_bits ORDER BY seq) AS incorrect
    FROM tags JOIN fill_times USING (tag)
)
SELECT filter_bits, seq, arrival_id, tag_pos, seq - incorrect AS correct, incorrect,
       incorrect / seq AS error_ratio
FROM running"""

SWEPT_LAYOUTS = """
FROM unnest([4096, 65536, 1000000, 16000000]) a(filter_bits), unnest([1, 2, 3]) b(hashes),
     unnest([1, 16]) c(shards)"""

BLOOM_SIZE_SWEEP = f"""
WITH {TAGS}, {bloom_fill_ctes(SWEPT_LAYOUTS)},
filled AS (
    SELECT filter_bits, hashes, shards, count(DISTINCT (shard, position)) AS set_bits
    FROM positions GROUP BY ALL
)
SELECT filter_bits, hashes, shards, count(*) FILTER (filled_at < first_seq) AS false_positives,
       coalesce(max(set_bits), 0) AS set_bits,
       false_positives / (SELECT max(seq) FROM tags) AS error_ratio,
       false_positives / nullif(count(tag), 0) AS fp_rate
FROM ({SWEPT_LAYOUTS})
LEFT JOIN fill_times USING (filter_bits, hashes, shards)
LEFT JOIN filled USING (filter_bits, hashes, shards)
GROUP BY 1, 2, 3"""
