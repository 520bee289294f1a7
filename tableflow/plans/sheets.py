"""Flat workbook sheets normalised into entity and link tables.

Sheets list a key only on the first row of a block and leave it blank ("same as above") on the rows
below. Filling works in sheet order, ``sheet_row`` within each ``sheet_file``, through
:func:`tableflow.operators.ordered.fill_forward`, so a very long file is split into row ranges and
never lands in one task. The whole-folder fill uses (file, block of rows) segments, so it runs in
parallel while still crossing file boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableflow.operators.ordered import fill_forward, ordered_scan
from tableflow.operators.profile import column_dependencies
from tableflow.operators.reshape import stack
from tableflow.sources.sinks import write_table
from tableflow.sources.tables import read_table, run_dir
from tableflow.sources.targets import Target, load

SHEET_ORDER = ["sheet_file", "sheet_row"]
STUDENT_COLUMNS = ["student_code", "student_surname", "student_first_name"]
# Rows per segment of the whole-folder fill: files are cut into blocks of this many sheet rows.
ROWS_PER_BLOCK = 100_000


def fill_within_files(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fill ``columns`` from the nearest non-null row above in the same file; leading rows stay null.
    Every sheet row names its file, so the file key is never null."""
    return fill_forward(df, columns, ["sheet_row"], ["sheet_file"], segment_by="sheet_row",
                        non_null_keys=True)


def _enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "enrolment_sheet")


def _staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staff_sheet")


def enrolment_rows(sheet: DataFrame) -> DataFrame:
    """Every enrolment row with its subject code filled down within its file."""
    filled = fill_within_files(sheet.select(*SHEET_ORDER, "subject_code", *STUDENT_COLUMNS), ["subject_code"])
    return filled.select(*SHEET_ORDER, "subject_code", *STUDENT_COLUMNS)


def subjects(sheet: DataFrame) -> DataFrame:
    """Subject table: code, subject and teacher of every row that carries a code, as read."""
    return sheet.where(F.col("subject_code").isNotNull()).select("subject_code", "subject", "teacher")


def normalize_enrolments_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: write the subject table from the enrolment sheet rows, replacing the previous one."""
    target = f"{run_dir(spark, 'normalize_enrolments')}/subjects"
    return write_table(subjects(_enrolments(spark, data_dir)), target)


def normalize_enrolments_rows(spark: SparkSession, data_dir: str, target: Target | None = None) -> DataFrame:
    """Job: replace the enrolment table: every row with its subject code filled down, less subject and teacher."""
    return load(enrolment_rows(_enrolments(spark, data_dir)), "normalize_enrolments_rows", target)


def normalize_enrolments_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: write the (subject code, student code) link table from the filled rows, not de-duplicated."""
    links = enrolment_rows(_enrolments(spark, data_dir)).select("subject_code", "student_code")
    return write_table(links, f"{run_dir(spark, 'normalize_enrolments')}/links")


def normalize_enrolments_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: write the distinct students named on the sheets (text compared exactly)."""
    students = _enrolments(spark, data_dir).select(*STUDENT_COLUMNS).distinct()
    return write_table(students, f"{run_dir(spark, 'normalize_enrolments')}/students")


def fill_down_global(spark: SparkSession, data_dir: str, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Fill subject code, subject and teacher across the whole folder in (file, row) order.

    Segments are (file, block of ``rows_per_block`` rows): each is filled in parallel, then the last
    known values of earlier segments are carried in from a one-row-per-segment summary.
    """
    sheet = _enrolments(spark, data_dir)
    cols = ["subject_code", "subject", "teacher"]
    segment = F.struct(F.col("sheet_file"), F.floor(F.col("sheet_row") / rows_per_block))
    out = ordered_scan(sheet, SHEET_ORDER, fills={f"_f_{c}": c for c in cols}, segments=segment)
    return out.select(*SHEET_ORDER, *[F.col(f"_f_{c}").alias(c) for c in cols], *STUDENT_COLUMNS)


def students_per_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct students and student listings per filled subject code."""
    rows = enrolment_rows(_enrolments(spark, data_dir)).where(F.col("subject_code").isNotNull())
    return rows.groupBy("subject_code").agg(F.countDistinct("student_code").alias("students"),
                                            F.count("student_code").alias("listings"))


def teacher_student_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per teacher: distinct subject codes taught and distinct students over those codes.

    Both sides are reduced to distinct pairs before the join on subject code, so the join moves one
    row per (teacher, code) and per (code, student), not per sheet row.
    """
    sheet = _enrolments(spark, data_dir)
    taught = subjects(sheet).where(F.col("teacher").isNotNull()).select("teacher", "subject_code").distinct()
    enrolled = (enrolment_rows(sheet).where(F.col("subject_code").isNotNull() & F.col("student_code").isNotNull())
                .select("subject_code", "student_code").distinct())
    per_teacher = taught.groupBy("teacher").agg(F.count(F.lit(1)).alias("subjects"))
    students = (taught.join(enrolled, "subject_code").select("teacher", "student_code").distinct()
                .groupBy("teacher").agg(F.count(F.lit(1)).alias("students")))
    return (per_teacher.join(students, "teacher", "left")
            .select("teacher", "subjects", F.coalesce("students", F.lit(0)).alias("students")))


def enrolment_orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: quarantine rows that no subject heads (before the first code of their file)."""
    orphans = enrolment_rows(_enrolments(spark, data_dir)).where(F.col("subject_code").isNull()) \
        .select(*SHEET_ORDER, *STUDENT_COLUMNS)
    return write_table(orphans, f"{run_dir(spark, 'enrolment_orphan_rows')}/enrolment_quarantine")


# ------------------------------------------------------------------------------------ staff sheets

def staff_rows(sheet: DataFrame) -> DataFrame:
    """Staff rows with ``employee_id`` filled down within each file (name is not filled)."""
    return fill_within_files(sheet, ["employee_id"])


def normalize_staff_employee_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: employee-to-job pairs from rows that carry an id, before any filling."""
    pairs = _staff(spark, data_dir).where(F.col("employee_id").isNotNull()).select("employee_id", "job_code")
    return write_table(pairs, f"{run_dir(spark, 'normalize_staff')}/employee_jobs")


def normalize_staff_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: distinct (filled id, name, city, department) rows."""
    employees = staff_rows(_staff(spark, data_dir)).select("employee_id", "name", "city", "department").distinct()
    return write_table(employees, f"{run_dir(spark, 'normalize_staff')}/employees")


def normalize_staff_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: distinct (job_code, job) pairs, text compared exactly."""
    jobs = _staff(spark, data_dir).select("job_code", "job").distinct()
    return write_table(jobs, f"{run_dir(spark, 'normalize_staff')}/jobs")


def normalize_staff_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: distinct (city, department) pairs."""
    attrs = _staff(spark, data_dir).select("city", "department").distinct()
    return write_table(attrs, f"{run_dir(spark, 'normalize_staff')}/attributes")


def employees_per_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct filled employee ids and listed rows per job code, continuation rows included."""
    rows = staff_rows(_staff(spark, data_dir)).where(F.col("job_code").isNotNull())
    return rows.groupBy("job_code").agg(F.countDistinct("employee_id").alias("employees"),
                                        F.count(F.lit(1)).alias("listed_rows"))


def staff_sheet_orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: quarantine rows listing a job before any employee id appears in their file."""
    orphans = staff_rows(_staff(spark, data_dir)).where(F.col("employee_id").isNull()) \
        .select(*SHEET_ORDER, "job_code", "job")
    return write_table(orphans, f"{run_dir(spark, 'staff_sheet_orphan_rows')}/staff_quarantine")


def staff_job_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees listed in both folders of staff sheets whose sets of job codes differ, with both sets in order."""
    def jobs(table: str, name: str) -> DataFrame:
        rows = staff_rows(read_table(spark, data_dir, table).select(*SHEET_ORDER, "employee_id", "job_code"))
        return (rows.where(F.col("employee_id").isNotNull()).groupBy("employee_id")
                .agg(F.sort_array(F.collect_set("job_code")).alias(name)))

    both = jobs("staff_sheet", "jobs_before").join(jobs("staff_sheet_later", "jobs_after"), "employee_id")
    return both.where("jobs_before != jobs_after")


def enrolment_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subject and student codes that stand for several subjects, teachers or names, case and outer blanks aside.

    Such codes cannot key a normalised table. Rows are counted per value first, so a code that heads a large part
    of the sheets is reduced before it is gathered.
    """
    keys = {"subject": "subject_code", "teacher": "subject_code",
            "student_surname": "student_code", "student_first_name": "student_code"}
    checked = F.array(*[F.struct(F.lit(field).alias("field"), F.col(code).alias("code"), F.lower(F.trim(field)).alias("value"))
                        for field, code in keys.items()])
    values = (_enrolments(spark, data_dir).select(F.inline(checked)).where("code IS NOT NULL AND value != ''")
              .groupBy("field", "code", "value").agg(F.count(F.lit(1)).alias("n")))
    return (values.groupBy("field", "code")
            .agg(F.sort_array(F.collect_list("value")).alias("variants"), F.sum("n").alias("listed_rows"))
            .where(F.size("variants") > 1))


def sheet_table_proposal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: which columns of the enrolment and staff sheets depend on which code; writes the conflicting keys.

    A key column and the columns that depend on it make one table of a normalised database.
    """
    proposals, out = {}, run_dir(spark, "sheet_table_proposal")
    for sheet, code in (("enrolment_sheet", "subject_code"), ("staff_sheet", "employee_id")):
        rows = fill_within_files(read_table(spark, data_dir, sheet), [code]).drop(*SHEET_ORDER)
        proposals[sheet], conflicts = column_dependencies(rows, rows.columns)
        write_table(conflicts, f"{out}/{sheet}_conflicts")
    return stack(proposals, "sheet").select("sheet", *proposals["staff_sheet"].columns)
