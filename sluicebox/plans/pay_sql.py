"""DuckDB SQL for the salary survey queries."""

DECIMAL_REGEX = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"

SALARY_CTES = f"""
stated AS (
    SELECT respondent, country AS written_country, nullif(country, '') AS country,
           CASE WHEN regexp_full_match(replace(salary, ',', ''), {DECIMAL_REGEX})
                THEN try_cast(replace(salary, ',', '') AS DOUBLE) END AS number,
           CASE lower(salary_type) WHEN 'weekly' THEN 52 WHEN 'monthly' THEN 12 ELSE 1 END AS factor
    FROM survey_responses WHERE regexp_matches(salary, '[1-9]')
),
paid AS (
    SELECT *, CASE WHEN isfinite(number) THEN number END AS amount, amount * factor AS annual_pay
    FROM stated
)"""

RESPONDENTS_BY_COUNTRY = (
    f"WITH {SALARY_CTES} SELECT country, count(*) AS respondents FROM paid GROUP BY 1"
)

ANNUAL_SALARIES = f"""
WITH {SALARY_CTES} SELECT respondent, written_country AS country, amount, factor, annual_pay FROM paid"""

SALARY_STATS_BY_PERIOD = f"""
WITH {SALARY_CTES}
SELECT country, factor, count(*) AS respondents, count(*) - count(amount) AS unparsed,
       min(annual_pay) AS min_pay, max(annual_pay) AS max_pay, avg(annual_pay) AS mean_pay
FROM paid GROUP BY ALL"""
