"""Result SQL (DuckDB dialect) for the weather jobs, used by the tests."""

DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

READINGS_CTE = f"""
latest AS (
  SELECT service, trim(city) AS city, fetched_at, payload
  FROM weather_payloads WHERE service IN ('meteo_alpha', 'meteo_beta')
  QUALIFY row_number() OVER (PARTITION BY service, trim(city), fetched_at
                             ORDER BY landed_at DESC, payload_id DESC) = 1
),
leaf AS (
  SELECT *, CASE WHEN json_valid(payload) THEN
      json_extract_string(payload, CASE WHEN service = 'meteo_alpha' THEN '$.fact.temp' ELSE '$.main.temp' END)
    END AS t
  FROM latest
),
readings AS (
  SELECT service, city, fetched_at,
    CASE WHEN NOT regexp_full_match(t, '{DECIMAL_TEXT}') THEN NULL
         WHEN service = 'meteo_alpha' THEN TRY_CAST(t AS DOUBLE)
         ELSE round_even(TRY_CAST(t AS DECIMAL(38,10)) - 273.15, 2)::DOUBLE END AS temperature
  FROM leaf
)"""

WEATHER_READINGS_SQL = "WITH " + READINGS_CTE + " SELECT * FROM readings"

DIGEST_CTE = READINGS_CTE + """,
digest AS (
  SELECT city, fetched_at,
    max(temperature) FILTER (WHERE service = 'meteo_alpha') AS alpha_temp,
    max(temperature) FILTER (WHERE service = 'meteo_beta') AS beta_temp
  FROM readings GROUP BY ALL
)"""

WEATHER_DIGEST_SQL = "WITH " + DIGEST_CTE + """
SELECT *, 'Weather in ' || city || chr(10) || 'meteo_alpha: ' || coalesce(printf('%.2f', alpha_temp), 'n/a')
  || ' degrees' || chr(10) || 'meteo_beta: ' || coalesce(printf('%.2f', beta_temp), 'n/a') || ' degrees' AS message
FROM digest"""

WEATHER_PROVIDER_GAP_SQL = "WITH " + DIGEST_CTE + """
SELECT city, count(*) AS runs, avg(alpha_temp - beta_temp) AS mean_gap,
       avg(abs(alpha_temp - beta_temp)) AS mean_abs_gap, max(abs(alpha_temp - beta_temp)) AS max_abs_gap
FROM digest WHERE alpha_temp IS NOT NULL AND beta_temp IS NOT NULL GROUP BY city"""

WEATHER_DAILY_CITY_STATS_SQL = "WITH " + READINGS_CTE + """
SELECT city, (fetched_at AT TIME ZONE 'UTC')::DATE AS day, service, count(temperature) AS readings,
       min(temperature) AS min_temp, max(temperature) AS max_temp, avg(temperature) AS mean_temp
FROM readings GROUP BY ALL"""

WEATHER_LATEST_PER_CITY_SQL = "WITH " + READINGS_CTE + """
SELECT city, service, max(fetched_at) AS fetched_at, arg_max(temperature, fetched_at) AS temperature
FROM readings WHERE temperature IS NOT NULL GROUP BY ALL"""

WEATHER_BAD_PAYLOADS_SQL = "WITH " + f"""
leaf AS (
  SELECT *, CASE WHEN json_valid(payload) THEN
      json_extract_string(payload, CASE WHEN service = 'meteo_alpha' THEN '$.fact.temp' ELSE '$.main.temp' END)
    END AS t
  FROM weather_payloads
),
flagged AS (
  SELECT payload_id, service, city, fetched_at, CASE
      WHEN service IS NULL OR service NOT IN ('meteo_alpha', 'meteo_beta') THEN 'unknown_service'
      WHEN payload IS NULL THEN 'missing_body'
      WHEN NOT json_valid(payload) THEN 'invalid_json'
      WHEN t IS NULL OR NOT regexp_full_match(t, '{DECIMAL_TEXT}') THEN 'no_temperature' END AS reason
  FROM leaf
)
SELECT * FROM flagged WHERE reason IS NOT NULL"""

WEATHER_HOURLY_CITY_SQL = "WITH " + READINGS_CTE + """
SELECT city, time_bucket(INTERVAL 1 HOUR, fetched_at) AS window_start, count(*) AS readings,
       avg(temperature) AS mean_temp
FROM readings WHERE temperature IS NOT NULL GROUP BY ALL"""

WEATHER_MISSING_PROVIDER_RUNS_SQL = "WITH " + DIGEST_CTE + """
SELECT city, (fetched_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS runs,
       count(*) FILTER (WHERE alpha_temp IS NOT NULL AND beta_temp IS NOT NULL) AS both,
       count(*) FILTER (WHERE alpha_temp IS NOT NULL AND beta_temp IS NULL) AS alpha_only,
       count(*) FILTER (WHERE alpha_temp IS NULL AND beta_temp IS NOT NULL) AS beta_only,
       count(*) FILTER (WHERE alpha_temp IS NULL AND beta_temp IS NULL) AS neither
FROM digest GROUP BY ALL"""

WEATHER_HOURLY_SERIES_SQL = "WITH " + READINGS_CTE + """,
measured AS (
  SELECT city, time_bucket(INTERVAL 1 HOUR, fetched_at) AS hour, avg(temperature) AS mean
  FROM readings WHERE temperature IS NOT NULL GROUP BY ALL
),
grid AS (
  SELECT city, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM measured GROUP BY city
),
ends AS (
  SELECT g.city, g.hour, m.mean, a.hour AS h0, a.mean AS m0, b.hour AS h1, b.mean AS m1
  FROM grid g LEFT JOIN measured m USING (city, hour)
  ASOF JOIN measured a ON a.city = g.city AND g.hour >= a.hour
  ASOF JOIN measured b ON b.city = g.city AND g.hour <= b.hour
)
SELECT city, hour, coalesce(mean, m0 + (m1 - m0) * date_diff('hour', h0, hour) / date_diff('hour', h0, h1)) AS temperature,
       mean IS NOT NULL AS measured
FROM ends"""
