"""Result SQL (DuckDB dialect) for the borrower jobs, used by the tests as an independent check."""

DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

CLEAN_CTE = f"""
typed AS (
  SELECT DISTINCT
    CASE WHEN regexp_full_match(children, '{DECIMAL_TEXT}') THEN trunc(TRY_CAST(children AS DOUBLE))::INTEGER END AS children,
    CASE WHEN regexp_full_match(days_employed, '{DECIMAL_TEXT}') THEN TRY_CAST(days_employed AS DOUBLE) END AS days_employed,
    dob_years, education, family_status, gender, income_type, debt,
    CASE WHEN regexp_full_match(total_income, '{DECIMAL_TEXT}') THEN TRY_CAST(total_income AS DOUBLE) END AS total_income,
    purpose
  FROM borrowers
),
labelled AS (
  SELECT *, CASE
      WHEN contains(purpose, 'авто') THEN 'операции с автомобилем'
      WHEN contains(purpose, 'недвиж') OR contains(purpose, 'жиль') THEN 'операции с недвижимостью'
      WHEN contains(purpose, 'свадьб') THEN 'проведение свадьбы'
      WHEN contains(purpose, 'образован') THEN 'получение образования'
      ELSE 'Unknown' END AS purpose_category
  FROM typed
),
means AS (SELECT income_type, avg(total_income) AS m FROM labelled GROUP BY income_type),
clean AS (
  SELECT l.*, coalesce(l.total_income, m.m) AS total_income2
  FROM labelled l LEFT JOIN means m ON l.income_type IS NOT DISTINCT FROM m.income_type
)"""

CLEANSE_BORROWERS_CLEAN_SQL = "WITH " + CLEAN_CTE + " SELECT * FROM clean"

CLEANSE_BORROWERS_NULL_REPORT_SQL = "WITH " + CLEAN_CTE + """
SELECT col_name, null_count FROM (
  SELECT count(*) FILTER (WHERE children IS NULL) AS children,
         count(*) FILTER (WHERE days_employed IS NULL) AS days_employed,
         count(*) FILTER (WHERE dob_years IS NULL) AS dob_years,
         count(*) FILTER (WHERE education IS NULL) AS education,
         count(*) FILTER (WHERE family_status IS NULL) AS family_status,
         count(*) FILTER (WHERE gender IS NULL) AS gender,
         count(*) FILTER (WHERE income_type IS NULL) AS income_type,
         count(*) FILTER (WHERE debt IS NULL) AS debt,
         count(*) FILTER (WHERE total_income IS NULL) AS total_income,
         count(*) FILTER (WHERE purpose IS NULL) AS purpose,
         count(*) FILTER (WHERE purpose_category IS NULL) AS purpose_category,
         count(*) FILTER (WHERE total_income2 IS NULL) AS total_income2
  FROM clean
) UNPIVOT (null_count FOR col_name IN (children, days_employed, dob_years, education, family_status,
  gender, income_type, debt, total_income, purpose, purpose_category, total_income2))"""

BORROWERS_PROFILE_NULLS_WIDE_SQL = """
SELECT count(*) FILTER (WHERE children IS NULL) AS children,
       count(*) FILTER (WHERE days_employed IS NULL) AS days_employed,
       count(*) FILTER (WHERE dob_years IS NULL) AS dob_years,
       count(*) FILTER (WHERE education IS NULL) AS education,
       count(*) FILTER (WHERE family_status IS NULL) AS family_status,
       count(*) FILTER (WHERE gender IS NULL) AS gender,
       count(*) FILTER (WHERE income_type IS NULL) AS income_type,
       count(*) FILTER (WHERE debt IS NULL) AS debt,
       count(*) FILTER (WHERE total_income IS NULL) AS total_income,
       count(*) FILTER (WHERE purpose IS NULL) AS purpose
FROM borrowers"""

BORROWER_CAST_REJECTS_SQL = f"""
SELECT *, CASE
    WHEN children <> '' AND NOT regexp_full_match(children, '{DECIMAL_TEXT}') THEN 'children'
    WHEN days_employed <> '' AND NOT regexp_full_match(days_employed, '{DECIMAL_TEXT}') THEN 'days_employed'
    WHEN total_income <> '' AND NOT regexp_full_match(total_income, '{DECIMAL_TEXT}') THEN 'total_income'
  END AS reason
FROM borrowers
WHERE (children <> '' AND NOT regexp_full_match(children, '{DECIMAL_TEXT}'))
   OR (days_employed <> '' AND NOT regexp_full_match(days_employed, '{DECIMAL_TEXT}'))
   OR (total_income <> '' AND NOT regexp_full_match(total_income, '{DECIMAL_TEXT}'))"""

BORROWER_PURPOSE_COUNTS_SQL = "WITH " + CLEAN_CTE + """
SELECT purpose_category, count(*) AS applications,
       count(*) FILTER (WHERE debt IN ('0', '1')) AS with_debt_flag,
       count(*) FILTER (WHERE debt = '1') AS defaults,
       CASE WHEN count(*) FILTER (WHERE debt IN ('0', '1')) > 0
            THEN (count(*) FILTER (WHERE debt = '1'))::DOUBLE / count(*) FILTER (WHERE debt IN ('0', '1')) END AS default_rate
FROM clean GROUP BY purpose_category"""

BORROWER_INCOME_BY_TYPE_SQL = "WITH " + CLEAN_CTE + """
SELECT income_type, count(*) AS applications, count(total_income) AS income_known,
       avg(total_income) AS mean_income, min(total_income) AS min_income, max(total_income) AS max_income
FROM clean GROUP BY income_type"""
