"""Result SQL (DuckDB dialect) for the catalogue jobs, used by the tests."""

INTEGER_TEXT = r"^[+-]?[0-9]+$"


def _int(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '{INTEGER_TEXT}') THEN TRY_CAST({col} AS INTEGER) END"


CATALOG_SEED_APPEND_SQL = f"""
SELECT * FROM (VALUES (1, 3, 5, 'intro', 'Vala Kor'), (2, 4, 5, 'guide', 'Tenmi Ros'),
                      (3, 5, 5, 'guide', 'Tenmi Ros')) s(id, category_id, rate, title, author)
  CROSS JOIN (SELECT TIMESTAMPTZ '2024-12-31 00:00:00+00' AS dt)
UNION ALL
SELECT {_int('id')}, {_int('category_id')}, {_int('rate')}, title, author, TIMESTAMPTZ '2024-12-31 00:00:00+00'
FROM catalog_incoming WHERE title = 'news'"""

CATALOG_INCOMING_REJECTS_SQL = f"""
SELECT *, CASE
    WHEN {_int('id')} IS NULL THEN 'id'
    WHEN category_id IS NOT NULL AND {_int('category_id')} IS NULL THEN 'category_id'
    WHEN rate IS NOT NULL AND {_int('rate')} IS NULL THEN 'rate' END AS reason
FROM catalog_incoming
WHERE {_int('id')} IS NULL OR (category_id IS NOT NULL AND {_int('category_id')} IS NULL)
   OR (rate IS NOT NULL AND {_int('rate')} IS NULL)"""

MERGED_CTE = f"""
accepted AS (
  SELECT {_int('id')} AS id, {_int('category_id')} AS category_id, {_int('rate')} AS rate, title, author, landed_at
  FROM catalog_incoming
  WHERE {_int('id')} IS NOT NULL AND (category_id IS NULL OR {_int('category_id')} IS NOT NULL)
    AND (rate IS NULL OR {_int('rate')} IS NOT NULL)
),
merged AS (
  SELECT * FROM accepted
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, rate DESC NULLS LAST,
    category_id DESC NULLS LAST, title DESC NULLS LAST, author DESC NULLS LAST) = 1
)"""

CATALOG_UPSERT_LATEST_SQL = "WITH " + MERGED_CTE + " SELECT * FROM merged"

CATALOG_CATEGORY_RATINGS_SQL = "WITH " + MERGED_CTE + """
SELECT category_id, count(*) AS items, count(rate) AS rated, avg(rate) AS mean_rate
FROM merged GROUP BY category_id"""

CATALOG_HISTORY_SQL = """
WITH ok AS (
  SELECT TRY_CAST(id AS INT) AS id, TRY_CAST(category_id AS INT) AS category_id, TRY_CAST(rate AS INT) AS rate, title, author, landed_at
  FROM catalog_incoming
  WHERE regexp_full_match(id, '[+-]?[0-9]+') AND TRY_CAST(id AS INT) IS NOT NULL
    AND (category_id IS NULL OR (regexp_full_match(category_id, '[+-]?[0-9]+') AND TRY_CAST(category_id AS INT) IS NOT NULL))
    AND (rate IS NULL OR (regexp_full_match(rate, '[+-]?[0-9]+') AND TRY_CAST(rate AS INT) IS NOT NULL))
),
states AS (
  SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY id, landed_at ORDER BY rate DESC NULLS LAST, category_id DESC NULLS LAST,
                                              title DESC NULLS LAST, author DESC NULLS LAST) = 1
),
marked AS (
  SELECT *, row_number() OVER w = 1 OR category_id IS DISTINCT FROM lag(category_id) OVER w OR rate IS DISTINCT FROM lag(rate) OVER w
    OR title IS DISTINCT FROM lag(title) OVER w OR author IS DISTINCT FROM lag(author) OVER w AS begins
  FROM states WINDOW w AS (PARTITION BY id ORDER BY landed_at)
)
SELECT id, row_number() OVER w AS version, category_id, rate, title, author, landed_at AS valid_from, lead(landed_at) OVER w AS valid_to
FROM marked WHERE begins WINDOW w AS (PARTITION BY id ORDER BY landed_at)"""
