"""DuckDB SQL for the itemset queries, using recursive CTEs to extend itemsets per basket."""

from sluicebox.plans.loading_sql import BASKET_LINES


def _frequent_itemsets_sql(cte_name: str, entries_sql: str) -> str:
    """Build CTEs for frequent itemsets per ``part`` from ``part, threshold, review, word`` rows."""
    return f"""
{cte_name}_items AS (
    FROM ({entries_sql}) QUALIFY count(*) OVER (PARTITION BY part, word) >= threshold
),
{cte_name}_grown AS (
    SELECT part, review, [word] AS words FROM {cte_name}_items
    UNION ALL
    SELECT part, review, list_append(g.words, i.word)
    FROM {cte_name}_grown g JOIN {cte_name}_items i USING (part, review) WHERE i.word > g.words[-1]
    QUALIFY count(*) OVER (PARTITION BY part, g.words, i.word) >= i.threshold
),
{cte_name} AS (SELECT part, words, count(*) AS support FROM {cte_name}_grown GROUP BY ALL)"""


def itemset_support_sql(itemsets_relation: str, entries_relation: str) -> str:
    """Build a subquery counting each distinct itemset's support in ``entries_relation``."""
    return f"""(
    WITH wanted AS (SELECT DISTINCT words FROM {itemsets_relation}),
    held AS (
        SELECT words, review
        FROM (SELECT words, unnest(words) AS word FROM wanted) JOIN {entries_relation} USING (word)
        GROUP BY words, review HAVING count(*) = len(words)
    )
    SELECT words,
           if(len(words) = 0, (SELECT count(DISTINCT review) FROM {entries_relation}), count(review)) support
    FROM wanted LEFT JOIN held USING (words) GROUP BY words
)"""


ENTRIES = """
entries AS (SELECT DISTINCT review, word FROM review_words WHERE review <> '' AND word <> ''),
totals AS (
    SELECT count(DISTINCT review) AS baskets, greatest(10, (baskets + 99) // 100) AS threshold
    FROM entries
)"""

FREQUENT = f"""
RECURSIVE {ENTRIES}, {_frequent_itemsets_sql("frequent", "SELECT 0 AS part, * FROM entries, totals")}"""

WATCHED = """
watched AS (SELECT set_id, list_sort(list_distinct(words)) AS words FROM watched_itemsets)"""

REVIEW_BASKETS = f"""
WITH {ENTRIES}
SELECT review, list(word ORDER BY word) AS words, count(*)::INT AS basket_size
FROM entries GROUP BY review"""

FREQUENT_WORDS = f"""
WITH {ENTRIES}
SELECT word, count(*) AS support, count(*) / baskets AS share
FROM entries, totals GROUP BY word, baskets, threshold HAVING count(*) >= threshold"""

FREQUENT_WORD_PAIRS = f"""
WITH {ENTRIES}
SELECT a.word AS word_a, b.word AS word_b, count(*) AS support
FROM entries a JOIN entries b USING (review) WHERE a.word < b.word
GROUP BY 1, 2 HAVING count(*) >= (SELECT greatest(10, (baskets + 999) // 1000) FROM totals)"""

FREQUENT_ITEMSETS = f"""
WITH {FREQUENT}
SELECT row_number() OVER (ORDER BY len(words), words) AS pos, words, len(words)::INT AS set_size,
       support
FROM frequent"""

LEVELWISE_FREQUENT_ITEMSETS = f"WITH {FREQUENT} SELECT words, support FROM frequent"

CHUNKED_ENTRIES = """
SELECT ('0x' || md5('0:' || review)[:15])::BIGINT % 4 AS part,
       greatest(40, totals.threshold) // 4 AS threshold, review, word
FROM entries, totals"""

CHUNKED_FREQUENT_ITEMSETS = f"""
WITH RECURSIVE {ENTRIES}, {_frequent_itemsets_sql("found", CHUNKED_ENTRIES)}
SELECT words, count(*)::INT AS chunks, s.support,
       s.support >= greatest(40, threshold) AS is_frequent
FROM found JOIN {itemset_support_sql("found", "entries")} s USING (words), totals GROUP BY ALL"""

ITEMSET_CANDIDATES = f"""
WITH {FREQUENT},
unions AS (
    SELECT list_sort(list_distinct(a.words || b.words)) AS united, a.words AS subset
    FROM frequent a JOIN frequent b ON len(a.words) = len(b.words)
    WHERE len(united) = len(a.words) + 1
)
SELECT united AS words, len(united)::INT AS set_size,
       count(DISTINCT subset)::INT AS frequent_subsets, count(support) > 0 AS is_frequent
FROM unions LEFT JOIN frequent ON frequent.words = united GROUP BY united"""

WATCHED_ITEMSET_SUPPORT = f"""
WITH {ENTRIES}, {WATCHED}
SELECT set_id, concat('(', array_to_string(words, ', '), ')') AS itemset,
       len(words)::INT AS set_size, support
FROM watched JOIN {itemset_support_sql("watched", "entries")} USING (words)"""

ASSOCIATION_RULES = f"""
WITH {FREQUENT},
rules AS (
    SELECT [w FOR w IN words IF w <> consequent] AS antecedent, consequent, support
    FROM (SELECT *, unnest(words) AS consequent FROM frequent)
)
SELECT rules.*, rules.support / a.support AS confidence, confidence / (c.support / baskets) AS lift
FROM rules JOIN frequent a ON a.words = antecedent JOIN frequent c ON c.words = [consequent], totals
WHERE 2 * rules.support >= a.support"""

CLOSED_ITEMSETS = f"""
WITH {FREQUENT}
SELECT a.words, a.support, count(b.words) = 0 AS is_maximal
FROM frequent a
LEFT JOIN frequent b ON len(b.words) > len(a.words) AND list_has_all(b.words, a.words)
GROUP BY 1, 2 HAVING max(b.support) IS DISTINCT FROM a.support"""

ITEMSET_SUPPORT_SWEEP = f"""
WITH {FREQUENT},
levels AS (
    SELECT support_percent, greatest(10, (baskets * support_percent + 99) // 100) AS threshold
    FROM totals, unnest([1, 2, 5, 10]) p(support_percent)
)
SELECT support_percent, len(words)::INT AS set_size, threshold, count(*) AS itemsets
FROM levels JOIN frequent ON support >= threshold GROUP BY ALL"""

BOTH_SNAPSHOTS = """
SELECT *, greatest(10, (count(DISTINCT review) OVER (PARTITION BY part) + 99) // 100) AS threshold
FROM (SELECT 'lost' AS part, * FROM entries UNION ALL SELECT 'gained', * FROM new_entries)"""

FREQUENT_ITEMSETS_REFRESH = f"""
WITH RECURSIVE {ENTRIES}, {BASKET_LINES},
new_entries AS (SELECT DISTINCT * FROM (FROM entries UNION ALL FROM delivered_pairs)),
{_frequent_itemsets_sql("found", BOTH_SNAPSHOTS)}
SELECT words, o.support AS old_support, n.support AS new_support,
       if(count(*) = 2, 'kept', min(part)) AS status
FROM found
JOIN {itemset_support_sql("found", "entries")} o USING (words)
JOIN {itemset_support_sql("found", "new_entries")} n USING (words)
GROUP BY 1, 2, 3"""

BASKET_COMPLETION = f"""
WITH {ENTRIES}, {BASKET_LINES},
held AS (
    SELECT review, list(word) AS words FROM (FROM entries UNION FROM delivered_pairs)
    WHERE review IN (SELECT review FROM delivered_pairs) GROUP BY review
)
SELECT review, consequent AS word, count(*) AS rules, max(confidence) AS confidence
FROM held JOIN ({ASSOCIATION_RULES})
ON list_has_all(words, antecedent) AND NOT list_contains(words, consequent) GROUP BY ALL"""
