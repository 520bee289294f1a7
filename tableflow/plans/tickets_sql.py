"""Result SQL (DuckDB dialect) stating what the ticket jobs return, used by the tests as an
independent check of the Spark plans. Tables are referenced by their names as views."""

STAGED_CTE = """
staged AS (
  SELECT objectid, restime, fieldname, fieldvalue, min(exported_at) AS first_exported_at,
         count(*) AS copies
  FROM ticket_changes
  WHERE objectid IS NOT NULL AND restime IS NOT NULL
  GROUP BY ALL
)"""

TIMELINE_CTE = STAGED_CTE + """,
fields AS (
  SELECT objectid, restime, lower(fieldname) = 'status' AS is_s, fieldvalue
  FROM staged WHERE lower(fieldname) IN ('status', 'gname2')
),
spine AS (
  SELECT objectid, restime, bool_or(NOT is_s) AS has_group FROM fields GROUP BY ALL
),
sv AS (SELECT DISTINCT objectid, restime, fieldvalue AS v FROM fields WHERE is_s),
gv AS (SELECT DISTINCT objectid, restime, fieldvalue AS v FROM fields WHERE NOT is_s),
inst AS (
  SELECT p.objectid AS ticket, p.restime AS t, s.v AS s, g.v AS g, p.has_group
  FROM spine p
  LEFT JOIN sv s ON s.objectid = p.objectid AND s.restime = p.restime
  LEFT JOIN gv g ON g.objectid = p.objectid AND g.restime = p.restime
),
ordered AS (
  SELECT *,
    row_number() OVER w AS rn,
    last_value(s IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS status,
    last_value(g IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS gfill,
    lead(t) OVER w AS next_t,
    first_value(has_group) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_has_group
  FROM inst
  WINDOW w AS (PARTITION BY ticket ORDER BY t, s NULLS FIRST, g NULLS FIRST)
),
timeline AS (
  SELECT ticket, t, s, g, has_group, rn, status,
    coalesce(gfill, CASE WHEN NOT first_has_group THEN '' END) AS group_name,
    CASE WHEN has_group THEN 1 END::INTEGER AS assigned,
    next_t,
    (next_t - t) / 3600.0 AS hours_open
  FROM ordered
),
paired AS (
  SELECT *,
    lag(status) OVER w AS prev_status,
    lag(group_name) OVER w AS prev_group,
    count(*) OVER (PARTITION BY ticket) AS n_rows
  FROM timeline
  WINDOW w AS (PARTITION BY ticket ORDER BY t, s NULLS FIRST, g NULLS FIRST)
)"""

TICKET_TIMELINE_SQL = "WITH " + TIMELINE_CTE + """
SELECT ticket::BIGINT AS ticket,
       strftime(make_timestamp(t * 1000000), '%Y-%m-%d %H:%M:%S') AS status_time,
       round(coalesce(hours_open, 0), 4)::DOUBLE AS hours, status, group_name, assigned
FROM timeline"""

TICKET_TIMELINE_OPEN_SQL = "WITH " + TIMELINE_CTE + """
SELECT ticket::BIGINT AS ticket,
       strftime(make_timestamp(t * 1000000), '%Y-%m-%d %H:%M:%S') AS status_time,
       hours_open::DOUBLE AS hours, status, group_name, assigned
FROM timeline"""

TICKET_LOG_STAGE_SQL = "WITH " + STAGED_CTE + " SELECT * FROM staged"

TICKET_CURRENT_STATE_SQL = "WITH " + TIMELINE_CTE + """
SELECT ticket, make_timestamp(max(t) * 1000000)::TIMESTAMPTZ AS last_change,
       arg_max(status, rn) AS status, arg_max(group_name, rn) AS group_name, count(*) AS changes
FROM timeline GROUP BY ticket"""

TICKET_STATE_AS_OF_SQL = "WITH " + TIMELINE_CTE + """
SELECT ticket, make_timestamp(max(t) * 1000000)::TIMESTAMPTZ AS since,
       arg_max(status, rn) AS status, arg_max(group_name, rn) AS group_name
FROM timeline WHERE t <= epoch(TIMESTAMPTZ '2024-07-01 00:00:00+00') GROUP BY ticket"""

TICKET_LIFETIME_SQL = "WITH " + TIMELINE_CTE + """
SELECT ticket, make_timestamp(min(t) * 1000000)::TIMESTAMPTZ AS first_change,
       make_timestamp(max(t) * 1000000)::TIMESTAMPTZ AS last_change,
       (max(t) - min(t)) / 3600.0 AS lifetime_hours,
       arg_max(status, rn) AS final_status,
       coalesce(arg_max(status, rn) = 'Closed', false) AS closed
FROM timeline GROUP BY ticket"""

TICKET_STATUS_HOURS_SQL = "WITH " + TIMELINE_CTE + """
SELECT ticket, status, sum(coalesce(hours_open, 0)) AS hours, count(*) AS intervals
FROM timeline WHERE status IS NOT NULL GROUP BY ALL"""

TICKET_SLA_BREACHES_SQL = "WITH " + TIMELINE_CTE + """,
sh AS (SELECT ticket, sum(coalesce(hours_open, 0)) AS h FROM timeline WHERE status = 'New' GROUP BY ticket)
SELECT ticket, h AS hours_in_status, h - 24 AS excess_hours FROM sh WHERE h > 24"""

GROUP_ASSIGNMENT_HOURS_SQL = "WITH " + TIMELINE_CTE + """
SELECT group_name, sum(coalesce(hours_open, 0)) AS hours, count(DISTINCT ticket) AS tickets,
       count(*) FILTER (WHERE assigned = 1) AS assignments
FROM timeline WHERE group_name IS NOT NULL GROUP BY group_name"""

STATUS_TRANSITION_COUNTS_SQL = "WITH " + TIMELINE_CTE + """
SELECT prev_status AS from_status, status AS to_status, count(*) AS transitions,
       count(DISTINCT ticket) AS tickets
FROM paired WHERE prev_status IS NOT NULL AND status IS NOT NULL AND prev_status <> status
GROUP BY ALL"""

GROUP_HANDOFF_COUNTS_SQL = "WITH " + TIMELINE_CTE + """
SELECT prev_group AS from_group, group_name AS to_group, count(*) AS handoffs,
       count(DISTINCT ticket) AS tickets
FROM paired
WHERE prev_group <> '' AND group_name <> '' AND prev_group <> group_name
GROUP BY ALL"""

TICKET_REASSIGNMENTS_SQL = "WITH " + TIMELINE_CTE + """
SELECT ticket, count(*) FILTER (WHERE assigned = 1) AS assignments,
       count(DISTINCT group_name) FILTER (WHERE group_name <> '') AS groups,
       count(*) FILTER (WHERE prev_group <> '' AND group_name <> '' AND prev_group <> group_name) AS handoffs
FROM paired GROUP BY ticket HAVING count(*) FILTER (WHERE assigned = 1) > 0"""

TICKET_REOPENS_SQL = "WITH " + TIMELINE_CTE + """
SELECT ticket, count(*) AS reopens, make_timestamp(min(t) * 1000000)::TIMESTAMPTZ AS first_reopen
FROM paired
WHERE prev_status IN ('Resolved', 'Closed') AND status IS NOT NULL AND status NOT IN ('Resolved', 'Closed')
GROUP BY ticket"""

DAILY_OPEN_BACKLOG_SQL = "WITH " + TIMELINE_CTE + """,
days AS (
  SELECT unnest(generate_series(min(make_timestamp(t * 1000000)::DATE), max(make_timestamp(t * 1000000)::DATE), INTERVAL 1 DAY))::DATE AS day
  FROM timeline
),
eod AS (
  SELECT d.day, tl.ticket, arg_max(tl.status, tl.rn) AS status
  FROM days d JOIN timeline tl ON make_timestamp(tl.t * 1000000)::DATE <= d.day
  GROUP BY d.day, tl.ticket
)
SELECT day, status, count(*) AS tickets FROM eod WHERE status IS NOT NULL GROUP BY ALL"""

TOP_BUSIEST_TICKETS_SQL = "WITH " + STAGED_CTE + """,
c AS (SELECT objectid AS ticket, count(*) AS changes FROM staged GROUP BY objectid)
SELECT (row_number() OVER (ORDER BY changes DESC, ticket))::INTEGER AS rank, ticket, changes
FROM c QUALIFY rank <= 20"""

CHANGE_LOG_ORDINAL_SQL = "WITH " + STAGED_CTE + """
SELECT row_number() OVER (ORDER BY restime, objectid, fieldname NULLS FIRST, fieldvalue NULLS FIRST) AS ordinal,
       objectid, restime, fieldname, fieldvalue
FROM staged"""

TICKET_CONFLICTING_CHANGES_SQL = "WITH " + STAGED_CTE + """
SELECT objectid AS ticket, restime AS change_time, lower(fieldname) AS field,
       count(DISTINCT fieldvalue) AS value_count, list_sort(list_distinct(list(fieldvalue))) AS field_values
FROM staged WHERE fieldname IS NOT NULL AND fieldvalue IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT fieldvalue) >= 2"""

TICKET_FIELD_PROFILE_SQL = "WITH " + STAGED_CTE + """
SELECT lower(trim(fieldname, ' ')) AS field_key, count(DISTINCT fieldname) AS spellings, count(*) AS changes,
       count(DISTINCT objectid) AS tickets, count(DISTINCT fieldvalue) AS distinct_values
FROM staged GROUP BY ALL"""

TICKET_LOG_QUALITY_REPORT_SQL = """
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE objectid IS NULL) AS null_objectid,
       count(*) FILTER (WHERE restime IS NULL) AS null_restime,
       count(*) FILTER (WHERE fieldname IS NULL) AS null_fieldname,
       count(*) FILTER (WHERE fieldvalue IS NULL) AS null_fieldvalue,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ticket_changes)) AS exact_repeats,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT objectid, restime, fieldname, fieldvalue
                                         FROM ticket_changes)) AS repeated_changes,
       count(*) FILTER (WHERE restime IS NOT NULL AND epoch(exported_at) - restime > 86400) AS late_rows,
       count(*) FILTER (WHERE fieldname IS NOT NULL AND lower(fieldname) NOT IN ('status', 'gname2')) AS unused_fields
FROM ticket_changes"""

GROUP_DAILY_BACKLOG_SQL = "WITH " + TIMELINE_CTE + """,
days AS (
  SELECT unnest(generate_series(min(make_timestamp(t * 1000000)::DATE), max(make_timestamp(t * 1000000)::DATE), INTERVAL 1 DAY))::DATE AS day
  FROM timeline
),
eod AS (
  SELECT d.day, tl.ticket, arg_max(tl.group_name, tl.rn) AS group_name
  FROM days d JOIN timeline tl ON make_timestamp(tl.t * 1000000)::DATE <= d.day
  GROUP BY d.day, tl.ticket
)
SELECT day, group_name, count(*) AS tickets FROM eod WHERE group_name <> '' GROUP BY ALL"""

TICKET_FIRST_ASSIGNMENT_HOURS_SQL = "WITH " + TIMELINE_CTE + """
SELECT ticket, make_timestamp(min(t) * 1000000)::TIMESTAMPTZ AS first_change,
       make_timestamp(min(t) FILTER (WHERE assigned = 1) * 1000000)::TIMESTAMPTZ AS first_assignment,
       (min(t) FILTER (WHERE assigned = 1) - min(t)) / 3600.0 AS hours_to_assignment
FROM timeline GROUP BY ticket"""

TICKET_RESOLUTION_CURVE_SQL = "WITH " + TIMELINE_CTE + """,
spans AS (
  SELECT min(t) AS start, min(t) FILTER (WHERE status IN ('Resolved', 'Closed')) AS done FROM timeline GROUP BY ticket
),
d AS (
  SELECT (coalesce(done, (SELECT max(t) FROM timeline)) - start) // 3600 AS hours, done IS NOT NULL AS resolved FROM spans
),
c AS (
  SELECT hours, (SELECT count(*) FROM d x WHERE x.hours >= d.hours) AS at_risk, count(*) FILTER (WHERE resolved) AS resolved
  FROM d GROUP BY hours HAVING count(*) FILTER (WHERE resolved) > 0
)
SELECT hours, at_risk, resolved,
       (SELECT product(1 - x.resolved / x.at_risk) FROM c x WHERE x.hours <= c.hours) AS open_share
FROM c"""

TICKET_RESOLUTION_PATHS_SQL = "WITH " + TIMELINE_CTE + """,
numbered AS (
  SELECT ticket, t, status, row_number() OVER w AS i, lag(status) OVER w AS before
  FROM timeline WINDOW w AS (PARTITION BY ticket ORDER BY t, s NULLS FIRST, g NULLS FIRST)
),
ends AS (SELECT ticket, min(i) AS last FROM numbered WHERE status IN ('Resolved', 'Closed') GROUP BY ticket),
paths AS (
  SELECT ticket, string_agg(status, ' > ' ORDER BY i) FILTER (WHERE status IS DISTINCT FROM before) AS path,
         (max(t) - min(t)) / 3600.0 AS hours
  FROM numbered JOIN ends USING (ticket) WHERE i <= last GROUP BY ticket
)
SELECT path, count(*) AS tickets, count(*) / (SELECT count(*) FROM paths) AS share, median(hours) AS median_hours
FROM paths GROUP BY path"""
