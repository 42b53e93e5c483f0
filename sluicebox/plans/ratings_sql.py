"""DuckDB reference SQL for the ratings queries."""

from sluicebox.plans.loading_sql import RATING_LINES

RATINGS = """
ratings AS (
    SELECT user_id, business_id, avg(stars) AS stars FROM train_ratings
    WHERE user_id <> '' AND business_id <> '' AND isfinite(stars) GROUP BY ALL
),
overall AS (SELECT avg(stars) AS g FROM ratings),
entries AS (
    SELECT 'user' AS kind, user_id AS owner_id, business_id AS other_id, stars FROM ratings
    UNION ALL SELECT 'business', business_id, user_id, stars FROM ratings
),
means AS (
    SELECT kind, owner_id, count(*) AS ratings, avg(stars) AS mean_stars,
           if(count(*) = 1, (avg(stars) + (FROM overall)) / 2, avg(stars)) AS shrunk_mean
    FROM entries GROUP BY kind, owner_id
),
pairs AS (
    SELECT user_id, business_id, count(*) AS requests FROM test_ratings
    WHERE user_id <> '' AND business_id <> '' GROUP BY ALL
),
classified AS (
    SELECT pairs.*,
           CASE WHEN u.kind IS NULL AND b.kind IS NULL THEN 'both_new'
                WHEN u.kind IS NULL THEN 'new_user' WHEN b.kind IS NULL THEN 'new_business'
                ELSE 'warm' END AS pair_kind,
           coalesce(list_avg([u.mean_stars, b.mean_stars]), (FROM overall)) AS plain,
           coalesce(u.shrunk_mean, b.shrunk_mean, (FROM overall)) AS shrunk
    FROM pairs
    LEFT JOIN (FROM means WHERE kind = 'user') u ON u.owner_id = user_id
    LEFT JOIN (FROM means WHERE kind = 'business') b ON b.owner_id = business_id
)"""

DICTIONARY = """
sourced AS (
    SELECT 'train' AS source, * FROM train_ratings UNION ALL SELECT 'test', * FROM test_ratings
),
dictionary AS (
    SELECT kind, original_id, row_number() OVER (PARTITION BY kind ORDER BY original_id) - 1 AS idx,
           count(*) FILTER (source = 'train') AS train_rows,
           count(*) FILTER (source = 'test') AS test_rows
    FROM (SELECT 'user' AS kind, user_id AS original_id, source FROM sourced
          UNION ALL SELECT 'business', business_id, source FROM sourced)
    WHERE original_id <> '' GROUP BY kind, original_id
)"""

RATING_ID_DICTIONARY = f"WITH {DICTIONARY} FROM dictionary"

ENCODED_RATINGS = f"""
WITH {DICTIONARY}
SELECT source, u.idx AS user_idx, b.idx AS business_idx, stars, user_id, business_id
FROM sourced
JOIN dictionary u ON u.kind = 'user' AND u.original_id = user_id
JOIN dictionary b ON b.kind = 'business' AND b.original_id = business_id"""

RATING_HISTORIES = f"""
WITH {RATINGS},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY kind, owner_id ORDER BY other_id) AS n FROM entries
)
SELECT kind, owner_id, ((n + 999) // 1000)::INT AS page,
       list(other_id ORDER BY n) AS other_ids, list(stars ORDER BY n) AS stars
FROM numbered GROUP BY ALL"""

RATING_MEANS = f"""
WITH {RATINGS}
FROM means
UNION ALL SELECT 'all', '', count(*), avg(stars), avg(stars) FROM ratings HAVING count(*) > 0"""

COLD_START_PREDICTIONS = f"""
WITH {RATINGS}
SELECT user_id, business_id, pair_kind, if(pair_kind = 'warm', NULL, plain) AS plain_fallback,
       if(pair_kind = 'warm', NULL, shrunk) AS shrunk_fallback
FROM classified"""

COMMON_RATERS = f"""
WITH {RATINGS},
chosen AS (
    FROM ratings WHERE business_id IN (
        SELECT business_id FROM ratings GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10)
)
SELECT a.business_id AS business_a, b.business_id AS business_b, user_id,
       a.stars AS stars_a, b.stars AS stars_b
FROM chosen a JOIN chosen b USING (user_id) WHERE a.business_id < b.business_id"""

MERGED_RATINGS = f"""
{RATING_LINES},
merged AS (
    SELECT user_id, business_id, coalesce(l.stars, r.stars) AS stars, r.stars AS old_stars,
           CASE WHEN r.stars IS NULL THEN 'inserted' WHEN l.stars IS NULL THEN 'kept'
                ELSE 'replaced' END AS outcome
    FROM ratings r FULL JOIN latest_lines l USING (user_id, business_id)
)"""

UPSERT_RATINGS = f"WITH {RATINGS}, {MERGED_RATINGS} FROM merged"
