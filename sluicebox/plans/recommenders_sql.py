"""DuckDB reference SQL for the item-based CF queries, using self-joins and built-in ``corr``."""

from sluicebox.plans.ratings_sql import MERGED_RATINGS, RATINGS

PEARSON = """
CASE WHEN min(a.stars) < max(a.stars) AND min(b.stars) < max(b.stars)
          AND abs(corr(a.stars, b.stars)) > 1e-9 THEN corr(a.stars, b.stars) ELSE 0 END"""

ITEM_MODEL = f"""
{RATINGS},
similarities AS (
    SELECT a.business_id, b.business_id AS neighbour_id, count(*) AS co_raters,
           {PEARSON} AS similarity
    FROM ratings a JOIN ratings b USING (user_id) GROUP BY ALL
),
neighbours AS (FROM similarities WHERE similarity > 0),
evidence AS (
    SELECT p.user_id, p.business_id, n.neighbour_id, r.stars, n.similarity
    FROM pairs p JOIN ratings r USING (user_id)
    JOIN neighbours n ON n.business_id = p.business_id AND n.neighbour_id = r.business_id
),
neighbourhoods AS (
    SELECT c.*, count(similarity) AS neighbours, sum(stars * similarity) / sum(similarity) AS w
    FROM classified c LEFT JOIN evidence USING (user_id, business_id) GROUP BY ALL
),
predictions AS (
    SELECT *, CASE WHEN neighbours >= 5 THEN w
                   WHEN neighbours > 0 THEN 0.6 * (FROM overall) + 0.4 * w
                   ELSE plain END AS prediction
    FROM neighbourhoods
),
scored AS (FROM test_ratings JOIN predictions USING (user_id, business_id) WHERE isfinite(stars))"""

ITEM_SIMILARITY = f"""
WITH {ITEM_MODEL}
SELECT business_id AS business_a, neighbour_id AS business_b, co_raters, similarity
FROM similarities WHERE business_id < neighbour_id"""

ITEM_SIMILARITY_REFRESH = f"""
WITH {ITEM_MODEL}, {MERGED_RATINGS},
rebuilt AS (
    SELECT a.business_id AS business_a, b.business_id AS business_b, count(*) AS co_raters,
           {PEARSON} AS similarity
    FROM merged a JOIN merged b USING (user_id) WHERE a.business_id < b.business_id
    GROUP BY 1, 2 HAVING bool_or(a.outcome <> 'kept' OR b.outcome <> 'kept')
)
SELECT rebuilt.*, s.similarity AS old_similarity
FROM rebuilt LEFT JOIN similarities s ON business_id = business_a AND neighbour_id = business_b"""

ITEM_TOP_NEIGHBOURS = f"""
WITH {ITEM_MODEL}
SELECT business_id,
       row_number() OVER (
           PARTITION BY business_id ORDER BY round(similarity, 9) DESC, co_raters DESC, neighbour_id
       )::INT AS pos,
       neighbour_id, co_raters, similarity
FROM neighbours WHERE business_id <> neighbour_id QUALIFY pos <= 10"""

ITEM_CF_EVIDENCE = f"""
WITH {ITEM_MODEL}
SELECT *, similarity / sum(similarity) OVER (PARTITION BY user_id, business_id) AS weight
FROM evidence"""

ITEM_CF_SCORED_RATINGS = f"""
WITH {ITEM_MODEL}
SELECT user_id, business_id, stars, prediction, neighbours,
       if(low = 4, '>=4', '>=' || low || ' and <' || (low + 1)) AS bucket
FROM (SELECT *, least(floor(round(abs(stars - prediction), 9)), 4)::INT AS low FROM scored)"""

ITEM_CF_TOP_RECOMMENDATIONS = f"""
WITH {ITEM_MODEL},
candidates AS (
    SELECT user_id, n.business_id, sum(stars * similarity) / sum(similarity) AS prediction,
           count(*) AS neighbours
    FROM ratings r JOIN neighbours n ON n.neighbour_id = r.business_id
    GROUP BY 1, 2 HAVING count(*) >= 5
)
SELECT user_id,
       row_number() OVER (
           PARTITION BY user_id ORDER BY round(prediction, 9) DESC, neighbours DESC, business_id
       )::INT AS pos,
       business_id, prediction, neighbours
FROM candidates ANTI JOIN ratings USING (user_id, business_id) QUALIFY pos <= 10"""

ITEM_CF_PARAMETER_SWEEP = f"""
WITH {ITEM_MODEL},
grid AS (
    FROM unnest([3, 5, 10]) a(min_neighbours), unnest([0, 50, 60, 80]) b(beta_percent), overall
)
SELECT min_neighbours, beta_percent, count(stars) AS scored,
       count(*) FILTER (neighbours > 0 AND neighbours < min_neighbours) AS shrunk,
       sqrt(avg(pow(stars - CASE WHEN neighbours >= min_neighbours THEN w
                                 WHEN neighbours > 0 THEN w + (g - w) * beta_percent / 100
                                 ELSE plain END, 2))) AS rmse
FROM grid LEFT JOIN scored ON true GROUP BY 1, 2"""
