"""DuckDB SQL for the ingestion queries."""

from sluicebox.plans.pay_sql import DECIMAL_REGEX

RATING_LINES = f"""
rating_fields AS (
    SELECT line_id, line, string_split(line, ',') AS f,
           coalesce(len(f) = 3 AND f[1] <> '' AND f[2] <> '' AND regexp_full_match(f[3], {DECIMAL_REGEX})
                    AND isfinite(try_cast(f[3] AS DOUBLE)), false) AS ok
    FROM rating_lines
),
latest_lines AS (
    SELECT f[1] AS user_id, f[2] AS business_id, arg_max(try_cast(f[3] AS DOUBLE), line_id) AS stars
    FROM rating_fields WHERE ok GROUP BY ALL
)"""

BASKET_LINES = """
basket_fields AS (
    SELECT line_id, string_split(line, ',') AS f, len(f) = 2 AND f[1] <> '' AND f[2] <> '' AS ok
    FROM basket_lines
),
delivered_pairs AS (SELECT DISTINCT f[1] AS review, f[2] AS word FROM basket_fields WHERE ok)"""

LOAD_SURVEY_LINES = """
WITH split AS (
    SELECT line_id, line, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS raw,
           [nullif(CASE WHEN x[1] = '"' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
            FOR x IN raw] AS fields
    FROM survey_lines
),
checked AS (
    SELECT line_id, line,
           CASE WHEN len(raw) = 6 AND array_to_string(raw, ',') = line
                     AND regexp_full_match(fields[1], '[0-9]{1,18}') THEN fields END AS f
    FROM split
)
SELECT line_id,
       CASE WHEN line = 'Respondent,Country,Employment,Salary,SalaryType,Remarks' THEN 'header'
            WHEN f IS NULL THEN 'bad' ELSE 'ok' END AS status,
       f[1]::BIGINT AS respondent, f[2] AS country, f[3] AS employment, f[4] AS salary,
       f[5] AS salary_type, f[6] AS remarks
FROM checked"""

LOAD_RATING_LINES = f"""
WITH {RATING_LINES}
SELECT line_id,
       CASE WHEN line = 'user_id,business_id,stars' THEN 'header' WHEN ok THEN 'ok' ELSE 'bad' END
           AS status,
       if(ok, f[1], NULL) AS user_id, if(ok, f[2], NULL) AS business_id,
       if(ok, try_cast(f[3] AS DOUBLE), NULL) AS stars
FROM rating_fields"""

LOAD_BASKET_LINES = f"""
WITH {BASKET_LINES}
SELECT line_id, if(ok, 'ok', 'bad') AS status, if(ok, f[1], NULL) AS review,
       if(ok, f[2], NULL) AS word
FROM basket_fields"""
