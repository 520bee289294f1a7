"""Result SQL (DuckDB dialect) for the sheet normalisation jobs, used by the tests."""

ENROLMENT_ROWS_CTE = """
filled AS (
  SELECT sheet_file, sheet_row,
    last_value(subject_code IGNORE NULLS) OVER (PARTITION BY sheet_file ORDER BY sheet_row
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS subject_code,
    student_code, student_surname, student_first_name
  FROM enrolment_sheet
)"""

STAFF_ROWS_CTE = """
staff AS (
  SELECT sheet_file, sheet_row,
    last_value(employee_id IGNORE NULLS) OVER (PARTITION BY sheet_file ORDER BY sheet_row
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS employee_id,
    name, job_code, job, city, department
  FROM staff_sheet
)"""

NORMALIZE_ENROLMENTS_SUBJECTS_SQL = """
SELECT subject_code, subject, teacher FROM enrolment_sheet WHERE subject_code IS NOT NULL"""

NORMALIZE_ENROLMENTS_ROWS_SQL = "WITH " + ENROLMENT_ROWS_CTE + " SELECT * FROM filled"

NORMALIZE_ENROLMENTS_LINKS_SQL = "WITH " + ENROLMENT_ROWS_CTE + " SELECT subject_code, student_code FROM filled"

NORMALIZE_ENROLMENTS_STUDENTS_SQL = """
SELECT DISTINCT student_code, student_surname, student_first_name FROM enrolment_sheet"""

FILL_DOWN_GLOBAL_SQL = """
SELECT sheet_file, sheet_row,
  last_value(subject_code IGNORE NULLS) OVER w AS subject_code,
  last_value(subject IGNORE NULLS) OVER w AS subject,
  last_value(teacher IGNORE NULLS) OVER w AS teacher,
  student_code, student_surname, student_first_name
FROM enrolment_sheet
WINDOW w AS (ORDER BY sheet_file, sheet_row ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

STUDENTS_PER_SUBJECT_SQL = "WITH " + ENROLMENT_ROWS_CTE + """
SELECT subject_code, count(DISTINCT student_code) AS students, count(student_code) AS listings
FROM filled WHERE subject_code IS NOT NULL GROUP BY subject_code"""

TEACHER_STUDENT_COUNTS_SQL = "WITH " + ENROLMENT_ROWS_CTE + """,
taught AS (SELECT DISTINCT teacher, subject_code FROM enrolment_sheet
           WHERE subject_code IS NOT NULL AND teacher IS NOT NULL)
SELECT t.teacher, count(DISTINCT t.subject_code) AS subjects, count(DISTINCT f.student_code) AS students
FROM taught t LEFT JOIN filled f ON f.subject_code = t.subject_code
GROUP BY t.teacher"""

ENROLMENT_ORPHAN_ROWS_SQL = "WITH " + ENROLMENT_ROWS_CTE + """
SELECT sheet_file, sheet_row, student_code, student_surname, student_first_name
FROM filled WHERE subject_code IS NULL"""

NORMALIZE_STAFF_EMPLOYEE_JOBS_SQL = """
SELECT employee_id, job_code FROM staff_sheet WHERE employee_id IS NOT NULL"""

NORMALIZE_STAFF_EMPLOYEES_SQL = "WITH " + STAFF_ROWS_CTE + """
SELECT DISTINCT employee_id, name, city, department FROM staff"""

NORMALIZE_STAFF_JOBS_SQL = "SELECT DISTINCT job_code, job FROM staff_sheet"

NORMALIZE_STAFF_ATTRIBUTES_SQL = "SELECT DISTINCT city, department FROM staff_sheet"

EMPLOYEES_PER_JOB_SQL = "WITH " + STAFF_ROWS_CTE + """
SELECT job_code, count(DISTINCT employee_id) AS employees, count(*) AS listed_rows
FROM staff WHERE job_code IS NOT NULL GROUP BY job_code"""

STAFF_SHEET_ORPHAN_ROWS_SQL = "WITH " + STAFF_ROWS_CTE + """
SELECT sheet_file, sheet_row, job_code, job FROM staff WHERE employee_id IS NULL"""

STAFF_JOB_CHANGES_SQL = "WITH " + ", ".join(f"""
{name}_rows AS (
  SELECT job_code, last_value(employee_id IGNORE NULLS) OVER (PARTITION BY sheet_file ORDER BY sheet_row
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS employee_id FROM {table}),
{name} AS (
  SELECT employee_id, coalesce(list_sort(list(DISTINCT job_code) FILTER (job_code IS NOT NULL)), []) AS jobs
  FROM {name}_rows WHERE employee_id IS NOT NULL GROUP BY employee_id)"""
    for name, table in (("earlier", "staff_sheet"), ("later", "staff_sheet_later"))) + """
SELECT employee_id, earlier.jobs AS jobs_before, later.jobs AS jobs_after
FROM earlier JOIN later USING (employee_id) WHERE earlier.jobs != later.jobs"""

ENROLMENT_KEY_CONFLICTS_SQL = "WITH v AS (" + " UNION ALL ".join(
    f"SELECT '{field}' AS field, {code} AS code, lower(trim({field}, ' ')) AS value FROM enrolment_sheet"
    for field, code in (("subject", "subject_code"), ("teacher", "subject_code"),
                        ("student_surname", "student_code"), ("student_first_name", "student_code"))) + """)
SELECT field, code, list_sort(list(DISTINCT value)) AS variants, count(*) AS listed_rows
FROM v WHERE code IS NOT NULL AND value != '' GROUP BY field, code HAVING count(DISTINCT value) > 1"""

SHEET_TABLE_PROPOSAL_SQL = """
WITH e AS (
  SELECT row_number() OVER () AS rid, last_value(subject_code IGNORE NULLS) OVER (PARTITION BY sheet_file ORDER BY sheet_row) AS subject_code,
         subject, teacher, student_code, student_surname, student_first_name FROM enrolment_sheet
),
s AS (
  SELECT row_number() OVER () AS rid, last_value(employee_id IGNORE NULLS) OVER (PARTITION BY sheet_file ORDER BY sheet_row) AS employee_id,
         name, job_code, job, city, department FROM staff_sheet
),
cells AS (
  SELECT 'enrolment_sheet' AS sheet, rid, c, lower(trim(v)) AS v
  FROM (SELECT rid, COLUMNS(* EXCLUDE (rid))::VARCHAR FROM e) UNPIVOT (v FOR c IN (* EXCLUDE (rid)))
  UNION ALL
  SELECT 'staff_sheet', rid, c, lower(trim(v)) FROM (SELECT rid, COLUMNS(* EXCLUDE (rid))::VARCHAR FROM s) UNPIVOT (v FOR c IN (* EXCLUDE (rid)))
),
per_key AS (
  SELECT k.sheet, k.c AS key_column, d.c AS dependent_column, k.v, count(*) AS n, count(DISTINCT d.v) AS vals
  FROM cells k JOIN cells d ON k.sheet = d.sheet AND k.rid = d.rid AND k.c <> d.c
  WHERE k.v <> '' AND d.v <> '' GROUP BY ALL
)
SELECT sheet, key_column, dependent_column, count(*) AS keys, count(*) FILTER (n > 1) AS repeated_keys,
       count(*) FILTER (vals > 1) AS conflicting_keys, count(*) FILTER (n > 1) > 0 AND count(*) FILTER (vals > 1) = 0 AS depends
FROM per_key GROUP BY ALL"""
