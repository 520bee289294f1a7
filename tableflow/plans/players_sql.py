"""Result SQL (DuckDB dialect) for the player jobs, used by the tests as an independent check."""

DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

CLEAN_CTE = f"""
clean0 AS (
  SELECT DISTINCT lower(name) AS name, lower(nationality) AS nationality, lower(club) AS club,
         lower(preferred_foot) AS preferred_foot, lower(position) AS position, age
  FROM players
  WHERE name IS NOT NULL AND nationality IS NOT NULL AND club IS NOT NULL
    AND preferred_foot IS NOT NULL AND position IS NOT NULL AND age IS NOT NULL
),
clean AS (
  SELECT *, CASE
      WHEN a < 20 THEN 'до 20'
      WHEN a BETWEEN 20 AND 30 THEN 'от 20 до 30'
      WHEN a BETWEEN 31 AND 36 THEN 'от 30 до 36'
      ELSE 'старше 36' END AS age_group
  FROM (SELECT *, CASE WHEN regexp_full_match(age, '{DECIMAL_TEXT}')
                       THEN trunc(TRY_CAST(age AS DOUBLE)) END AS a FROM clean0)
)"""

CLEANSE_PLAYERS_CLEAN_SQL = "WITH " + CLEAN_CTE + """
SELECT name, nationality, club, preferred_foot, position, age, age_group FROM clean"""

CLEANSE_PLAYERS_BAND_COUNTS_SQL = "WITH " + CLEAN_CTE + """
SELECT age_group, count(*) AS players FROM clean GROUP BY age_group"""

PLAYERS_BAND_BY_CLUB_SQL = "WITH " + CLEAN_CTE + """
SELECT club, age_group, count(*) AS players,
       count(*) / sum(count(*)) OVER (PARTITION BY club) AS share
FROM clean GROUP BY club, age_group"""

PLAYERS_BY_NATIONALITY_POSITION_SQL = "WITH " + CLEAN_CTE + f"""
SELECT nationality, position, count(*) AS players,
       avg(CASE WHEN regexp_full_match(age, '{DECIMAL_TEXT}') THEN TRY_CAST(age AS DOUBLE) END) AS mean_age
FROM clean GROUP BY ALL"""

CLEANSE_PLAYERS_PROFILE_SQL = """
SELECT count(*) FILTER (WHERE name IS NULL OR name = '' OR lower(name) = 'nan') AS name,
       count(*) FILTER (WHERE nationality IS NULL OR nationality = '' OR lower(nationality) = 'nan') AS nationality,
       count(*) FILTER (WHERE club IS NULL OR club = '' OR lower(club) = 'nan') AS club,
       count(*) FILTER (WHERE preferred_foot IS NULL OR preferred_foot = '' OR lower(preferred_foot) = 'nan') AS preferred_foot,
       count(*) FILTER (WHERE position IS NULL OR position = '' OR lower(position) = 'nan') AS position,
       count(*) FILTER (WHERE age IS NULL OR age = '' OR lower(age) = 'nan') AS age
FROM players"""
