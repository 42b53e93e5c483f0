"""DuckDB SQL for the text and clustering queries, with k-means iterations unrolled as CTEs."""

from sluicebox.plans.loading_sql import BASKET_LINES

TERMS = """
docs AS (SELECT doc_id, text FROM review_texts WHERE text IS NOT NULL),
counts AS (
    SELECT doc_id, term, count(*) AS tf
    FROM (SELECT doc_id, unnest(string_split(rtrim(text, ' '), ' ')) AS term
          FROM docs WHERE rtrim(text, ' ') <> '')
    GROUP BY ALL
),
vocabulary AS (
    SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_index, count(*) AS df,
           sum(tf)::BIGINT AS occurrences
    FROM counts GROUP BY term
),
tfidf AS (
    SELECT doc_id, term, tf, df,
           tf * ln(((SELECT count(*) FROM vocabulary) + 1) / (df + 1)) AS weight,
           tf * ln(((SELECT count(*) FROM docs) + 1) / (df + 1)) AS weight_by_docs
    FROM counts JOIN vocabulary USING (term)
)"""


def _vectors(weights_relation: str) -> str:
    """Build vector and squared-norm CTEs. A document with no terms gets one null-term row."""
    return f"""
vectors AS MATERIALIZED (
    SELECT doc_id, term, coalesce(weight, 0)::DOUBLE AS weight
    FROM docs LEFT JOIN {weights_relation} USING (doc_id)
),
norms AS MATERIALIZED (SELECT doc_id, sum(weight * weight) AS norm FROM vectors GROUP BY 1)"""


def _initial_centroids_sql(k: int) -> str:
    return f"""
SELECT cluster_id, term, weight FROM vectors JOIN (
    SELECT doc_id, row_number() OVER (ORDER BY md5('20181031:' || doc_id), doc_id) AS cluster_id
    FROM docs QUALIFY cluster_id <= {k}) USING (doc_id)"""


def _lloyd_ctes(init_sql: str, num_iterations: int) -> str:
    """Build CTEs for Lloyd's algorithm: ``centroids_i`` -> ``assigned_i`` -> ``centroids_i+1``."""
    ctes = [f"centroids_1 AS MATERIALIZED ({init_sql})"]
    for i in range(1, num_iterations + 1):
        ctes.append(f"""
distances_{i} AS (
    SELECT doc_id, cluster_id, greatest(0, d.norm - 2 * coalesce(dot, 0) + c.norm) AS dist2
    FROM norms d
    CROSS JOIN (SELECT cluster_id, sum(weight * weight) AS norm FROM centroids_{i} GROUP BY 1) c
    LEFT JOIN (SELECT doc_id, cluster_id, sum(v.weight * c.weight) AS dot
               FROM vectors v JOIN centroids_{i} c USING (term) GROUP BY 1, 2)
        USING (doc_id, cluster_id)
    QUALIFY dist2 <= min(dist2) OVER (PARTITION BY doc_id) * (1 + 1e-9)
),
assigned_{i} AS MATERIALIZED (
    SELECT doc_id, min(cluster_id) AS cluster_id, arg_min(dist2, cluster_id) AS dist2
    FROM distances_{i} GROUP BY 1
),
centroids_{i + 1} AS MATERIALIZED (
    SELECT cluster_id, term, size, sum(weight) / size AS weight
    FROM (SELECT *, count(*) OVER (PARTITION BY cluster_id) AS size FROM assigned_{i})
    JOIN vectors USING (doc_id) GROUP BY 1, 2, 3
)""")
    return ",".join(ctes)


def _report_sql(vector_ctes: str) -> str:
    return f"""
WITH {vector_ctes}, {_lloyd_ctes(_initial_centroids_sql(5), 20)},
errors AS (
    SELECT cluster_id, count(doc_id) AS size, if(sum(dist2) >= 1e-6, sum(dist2), 0) AS error
    FROM range(1, 6) ids(cluster_id) LEFT JOIN assigned_20 USING (cluster_id) GROUP BY 1
),
heaviest AS (
    SELECT cluster_id, list(term ORDER BY round(weight, 9) DESC, term)[:10] AS terms
    FROM centroids_20 WHERE weight <> 0 GROUP BY 1
)
SELECT cluster_id::INT AS cluster_id, size, error, sum(error) OVER () AS wsse,
       coalesce(terms, []) AS terms
FROM errors LEFT JOIN heaviest USING (cluster_id)"""


COUNT_VECTORS = f"{TERMS}, {_vectors('(SELECT *, tf AS weight FROM counts)')}"
TFIDF_VECTORS = f"{TERMS}, {_vectors('tfidf')}"
FIRST_ITERATION = f"{COUNT_VECTORS}, {_lloyd_ctes('FROM start_centroids', 1)}"
ALL_ITERATIONS = f"{COUNT_VECTORS}, {_lloyd_ctes('FROM start_centroids', 20)}"

CORPUS_VOCABULARY = f"WITH {TERMS} FROM vocabulary"

WORD_COUNT_VECTORS = f"""
WITH {TERMS},
lists AS (
    SELECT doc_id, list(term_index ORDER BY term) AS indices, list(tf ORDER BY term) AS tfs
    FROM counts JOIN vocabulary USING (term) GROUP BY 1
)
SELECT doc_id, (SELECT count(*) FROM vocabulary) AS dimension, coalesce(indices, []) AS indices,
       coalesce(tfs, []) AS counts
FROM docs LEFT JOIN lists USING (doc_id)"""

TFIDF_WEIGHTS = f"WITH {TERMS} FROM tfidf"

DOCUMENT_SAMPLE = f"""
WITH {TERMS}
SELECT row_number() OVER (ORDER BY md5('20181031:' || doc_id), doc_id)::INT AS pos, doc_id, text
FROM docs QUALIFY pos <= 5"""

KMEANS_WORD_COUNT_REPORT = _report_sql(COUNT_VECTORS)
KMEANS_TFIDF_REPORT = _report_sql(TFIDF_VECTORS)

NEAREST_CENTROID = f"WITH {FIRST_ITERATION} FROM assigned_1"

CENTROID_UPDATE = f"""
WITH {FIRST_ITERATION}
SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY weight DESC, term) AS pos
FROM centroids_2 WHERE term IS NOT NULL"""

KMEANS_GIVEN_START = f"""
WITH {ALL_ITERATIONS} SELECT doc_id, cluster_id, if(dist2 < 1e-6, 0, dist2) AS dist2 FROM assigned_20"""

ALL_ASSIGNMENTS = " UNION ALL ".join(
    f"SELECT {i} AS iteration, * FROM assigned_{i}" for i in range(1, 21)
)

KMEANS_CONVERGENCE_TRACE = f"""
WITH {ALL_ITERATIONS},
moves AS (
    SELECT *,
           cluster_id <> lag(cluster_id) OVER (PARTITION BY doc_id ORDER BY iteration) AS has_moved
    FROM ({ALL_ASSIGNMENTS})
)
SELECT iteration::INT AS iteration, count(DISTINCT cluster_id)::INT AS clusters,
       if(iteration > 1, count(*) FILTER (has_moved), NULL) AS moved, coalesce(sum(dist2), 0) wsse
FROM range(1, 21) numbers(iteration) LEFT JOIN moves USING (iteration) GROUP BY numbers.iteration"""

EMBEDDINGS = """
docs AS (
    SELECT vec_id AS doc_id, label, embedding FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
),
axes AS (SELECT doc_id, label, unnest(range(64)) AS term, unnest(embedding) AS weight FROM docs)"""

EMBEDDING_LABEL_ERRORS = f"""
WITH {EMBEDDINGS}
SELECT label, size, size * sum(variance) AS error
FROM (SELECT label, term, count(*) AS size, var_pop(weight) AS variance FROM axes GROUP BY ALL)
GROUP BY label, size"""

DENSE_VECTOR_KMEANS = f"""
WITH {EMBEDDINGS}, {_vectors("axes")}, {_lloyd_ctes(_initial_centroids_sql(5), 20)}
SELECT doc_id AS vec_id,
       list_position((SELECT list_sort(list(DISTINCT cluster_id)) FROM centroids_20), cluster_id)
           AS cluster_id,
       if(dist2 < 1e-9, 0, dist2) AS dist2
FROM assigned_20"""

KMEANS_K_SWEEP = " UNION ALL ".join(
    f"""(
WITH {TFIDF_VECTORS}, {_lloyd_ctes(_initial_centroids_sql(k), 20)}
SELECT {k} AS k, count(*)::INT AS clusters, coalesce(max(size), 0) AS largest,
       coalesce(sum(error), 0) AS wsse
FROM (SELECT count(*) AS size, sum(dist2) AS error FROM assigned_20 GROUP BY cluster_id))"""
    for k in (2, 5, 8, 12)
)

CLUSTER_REPRESENTATIVES = f"""
WITH {FIRST_ITERATION}
SELECT cluster_id, side,
       row_number() OVER (PARTITION BY cluster_id, side
                          ORDER BY sign * round(dist2, 6), doc_id)::INT AS pos,
       doc_id, dist2
FROM assigned_1, (VALUES ('nearest', 1), ('farthest', -1)) sides(side, sign) QUALIFY pos <= 5"""

CLUSTER_SILHOUETTE = f"""
WITH {FIRST_ITERATION},
clusters AS (
    SELECT cluster_id, count(*) AS size, avg(norm) AS mean_norm
    FROM assigned_1 JOIN norms USING (doc_id) GROUP BY 1
),
mean_distances AS (
    SELECT doc_id, cluster_id, size, norm + mean_norm - 2 * coalesce(dot, 0) AS distance
    FROM norms CROSS JOIN clusters
    LEFT JOIN (SELECT doc_id, cluster_id, sum(v.weight * c.weight) AS dot
               FROM vectors v JOIN centroids_2 c USING (term) GROUP BY 1, 2)
        USING (doc_id, cluster_id)
),
sides AS (
    SELECT doc_id, own.cluster_id,
           min(distance * size / nullif(size - 1, 0)) FILTER (m.cluster_id = own.cluster_id) AS a,
           min(distance) FILTER (m.cluster_id <> own.cluster_id) AS b
    FROM assigned_1 own JOIN mean_distances m USING (doc_id) GROUP BY 1, 2
),
scores AS (SELECT cluster_id, coalesce((b - a) / nullif(greatest(a, b), 0), 0) AS score FROM sides)
SELECT cluster_id, count(*) AS size, avg(score) AS silhouette,
       (SELECT avg(score) FROM scores) AS overall
FROM scores GROUP BY 1"""

CLUSTER_FREQUENT_PAIRS = f"""
WITH {FIRST_ITERATION},
common AS (FROM counts SEMI JOIN (FROM vocabulary WHERE df >= 10) USING (term)),
supports AS (
    SELECT cluster_id, a.term AS term_a, b.term AS term_b, count(*) AS support,
           (sum(count(*)) OVER (PARTITION BY a.term, b.term))::BIGINT AS corpus_support
    FROM common a JOIN common b USING (doc_id) JOIN assigned_1 USING (doc_id)
    WHERE a.term < b.term GROUP BY 1, 2, 3
)
SELECT supports.* FROM supports
JOIN (SELECT cluster_id, count(*) AS size FROM assigned_1 GROUP BY 1) USING (cluster_id)
WHERE support >= 10 AND 5 * support >= size"""

NEW_REVIEW_CLUSTERS = f"""
WITH {TFIDF_VECTORS}, {_lloyd_ctes(_initial_centroids_sql(5), 19)}, {BASKET_LINES},
delivered AS (
    SELECT review, term, tf, tf * ln(((SELECT count(*) FROM vocabulary) + 1) / (df + 1)) AS weight
    FROM (SELECT f[1] AS review, f[2] AS term, count(*) AS tf
          FROM basket_fields WHERE ok GROUP BY ALL)
    LEFT JOIN vocabulary USING (term)
),
reviews AS (
    SELECT review, sum(tf)::BIGINT AS words, sum(if(weight ISNULL, tf, 0))::BIGINT AS unknown_words,
           coalesce(sum(weight * weight), 0) AS norm
    FROM delivered GROUP BY 1
),
closest AS (
    SELECT review, cluster_id, greatest(0, r.norm - 2 * coalesce(dot, 0) + c.norm) AS dist2
    FROM reviews r
    CROSS JOIN (SELECT cluster_id, sum(weight * weight) AS norm FROM centroids_20 GROUP BY 1) c
    LEFT JOIN (SELECT review, cluster_id, sum(d.weight * c.weight) AS dot
               FROM delivered d JOIN centroids_20 c USING (term) GROUP BY 1, 2)
        USING (review, cluster_id)
    QUALIFY dist2 <= min(dist2) OVER (PARTITION BY review) * (1 + 1e-9)
)
SELECT review, words, unknown_words, min(cluster_id)::INT AS cluster_id,
       arg_min(if(dist2 < 1e-6, 0, dist2), cluster_id) AS dist2
FROM reviews LEFT JOIN closest USING (review) GROUP BY ALL"""
