"""Hand-derived cases: small invented inputs with the results worked out by hand."""

from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from tableflow.operators.profile import null_report
from tableflow.plans import borrowers, loans, players, sheets, tickets
from tableflow.plans.catalog import SEED_ROWS, merge_latest

T0 = 1704067200  # 2024-01-01 00:00:00 UTC

TICKET_LOG = [
    (1, T0, "Status", "New"), (1, T0, "Status", "New"), (1, T0 + 1800, "GNAME2", "L1"),
    (1, T0 + 3000, "Status", "Work"), (1, T0 + 3000, "GNAME2", "L2"), (1, T0 + 3600, "Comment", "ignored"),
    (1, T0 + 10200, "Status", "Closed"), (2, T0, "GNAME2", "L1"), (2, T0 + 3600, "Status", "New"),
]
LOG_SCHEMA = "objectid bigint, restime bigint, fieldname string, fieldvalue string"


def _timeline(spark, rounded=True, **kw):
    rows = tickets.timeline_rows(spark.createDataFrame(TICKET_LOG, LOG_SCHEMA), **kw)
    return sorted(tuple(r) for r in tickets.timeline_view(rows, rounded).collect())


def test_ticket_timeline_golden(spark):
    assert _timeline(spark) == [
        (1, "2024-01-01 00:00:00", 0.5, "New", "", None),
        (1, "2024-01-01 00:30:00", 0.3333, "New", "L1", 1),
        (1, "2024-01-01 00:50:00", 2.0, "Work", "L2", 1),
        (1, "2024-01-01 02:50:00", 0.0, "Closed", "L2", None),
        (2, "2024-01-01 00:00:00", 1.0, None, "L1", 1),
        (2, "2024-01-01 01:00:00", 0.0, "New", "L1", None),
    ]


def test_ticket_timeline_open_golden(spark):
    got = _timeline(spark, rounded=False)
    assert [r[2] for r in got] == [0.5, 1200 / 3600, 2.0, None, 1.0, None]
    # Ticket 2 never inherits ticket 1's last status.
    assert got[4][3] is None


def test_timeline_segments_do_not_change_result(spark):
    plain = _timeline(spark, cut_points=[])
    for cuts in ([T0 + 1000.0], [T0 + 1800.0, T0 + 3000.0], [T0 + 1.0, T0 + 3600.0, T0 + 5000.0]):
        assert _timeline(spark, cut_points=cuts) == plain


def test_borrowers_golden(spark):
    raw = spark.createDataFrame([
        ("1", "10", "40", "e", "f", "F", "A", "0", "100", "автомобиль на свадьбу"),
        ("1", "10", "40", "e", "f", "F", "A", "0", "100.0", "автомобиль на свадьбу"),
        ("0", "10", "40", "e", "f", "F", "A", "0", "300", "покупка жилья"),
        ("x", "10", "40", "e", "f", "F", "A", "0", None, "образование"),
        ("2", "10", "40", "e", "f", "F", "B", "0", None, "Авто"),
    ], ", ".join(f"{c} string" for c in borrowers.RAW_COLUMNS))
    clean = borrowers.clean_borrowers(raw)
    got = sorted((r.purpose_category, r.total_income2) for r in clean.collect())
    assert got == sorted([("операции с автомобилем", 100.0), ("операции с недвижимостью", 300.0),
                          ("получение образования", 200.0), ("Unknown", None)])
    report = {r.col_name: r.null_count for r in null_report(clean).collect()}
    assert report.pop("children") == 1 and report.pop("total_income") == 2 and report.pop("total_income2") == 1
    assert set(report.values()) == {0} and len(report) == 9


def test_players_golden(spark):
    rows = [("Ann", "X", "19"), ("ANN", "x", "19"), ("Bo", "X", "20"), ("Cy", "X", "30"), ("Di", "X", "31"),
            ("Ed", "NaN", "36"), ("Flo", "X", "37"), ("Gus", None, "25")]
    raw = spark.createDataFrame([(n, "RU", c, "left", "GK", a) for n, c, a in rows],
                                ", ".join(f"{c} string" for c in players.PLAYER_COLUMNS))
    from tableflow.operators.profile import missing_counts

    assert missing_counts(raw).first()["club"] == 2
    counts = {r.age_group: r.players for r in
              players.clean_players(raw).groupBy("age_group").count().withColumnRenamed("count", "players").collect()}
    assert counts == {"до 20": 1, "от 20 до 30": 2, "от 30 до 36": 2, "старше 36": 1}


ENROL_SCHEMA = ("sheet_file string, sheet_row bigint, subject_code bigint, subject string, teacher string, "
                "student_code bigint, student_surname string, student_first_name string")


def test_enrolments_golden(spark):
    sheet = spark.createDataFrame([
        ("f1", 2, None, None, None, 9, "Orlov", "Ilya"), ("f1", 3, 1, "Maths", "Petrov", 7, "Sokol", "Vera"),
        ("f1", 4, None, None, None, 8, "Kim", "Oleg"), ("f1", 5, 2, "Physics", "Lebed", 7, "Sokol", "Vera"),
    ], ENROL_SCHEMA)
    assert sorted(tuple(r) for r in sheets.subjects(sheet).collect()) == [(1, "Maths", "Petrov"), (2, "Physics", "Lebed")]
    rows = sheets.enrolment_rows(sheet).orderBy("sheet_row").collect()
    assert [r.subject_code for r in rows] == [None, 1, 1, 2]
    assert [(r.subject_code, r.student_code) for r in rows] == [(None, 9), (1, 7), (1, 8), (2, 7)]
    assert sheet.select(*sheets.STUDENT_COLUMNS).distinct().count() == 3


def test_employees_golden(spark):
    staff = spark.createDataFrame([
        ("f", 2, "E1", "Ada", "J1", "Chef", "Omsk", "D"), ("f", 3, None, None, "J2", "Waiter", "Omsk", "D"),
        ("f", 4, "E2", "Bo", "J2", "Waiter", "Tver", "D"),
    ], "sheet_file string, sheet_row bigint, employee_id string, name string, job_code string, job string, "
       "city string, department string")
    pairs = staff.where(F.col("employee_id").isNotNull()).select("employee_id", "job_code").collect()
    assert sorted(tuple(r) for r in pairs) == [("E1", "J1"), ("E2", "J2")]
    employees = sheets.staff_rows(staff).select("employee_id", "name", "city").distinct().collect()
    assert set(tuple(r) for r in employees) == {("E1", "Ada", "Omsk"), ("E1", None, "Omsk"), ("E2", "Bo", "Tver")}


SCHEDULE_SCHEMA = ("loan_id bigint, number int, month date, payment_amount decimal(18,2), "
                   "principal_payment decimal(18,2), interest_payment decimal(18,2), balance decimal(18,2), "
                   "scenario string")


def _schedule(spark):
    d = Decimal
    rows = []
    for scen in ("General", "120"):
        for n, (p, i) in enumerate([(100, 50), (110, 40), (None, 30), (130, 20)], start=1):
            rows.append((1, n, date(2024, n, 1), None, None if p is None else d(p), d(i), None, scen))
    return spark.createDataFrame(rows, SCHEDULE_SCHEMA)


def test_loan_cumulative_golden(spark):
    out = loans.cumulative_totals(_schedule(spark), ["loan_id", "scenario"]).orderBy("scenario", "number")
    got = [(r.scenario, r.principal_total, r.interest_total) for r in out.collect()]
    for scen in ("General", "120"):
        series = [(p, i) for s, p, i in got if s == scen]
        assert series == [(Decimal(100), Decimal(50)), (Decimal(210), Decimal(90)),
                          (Decimal(210), Decimal(120)), (Decimal(340), Decimal(140))]
    kept = loans.cumulative_totals(_schedule(spark), ["loan_id", "scenario"], keep_nulls=True)
    assert [r.principal_total for r in kept.where("scenario = 'General'").orderBy("number").collect()] == \
        [Decimal(100), Decimal(210), None, Decimal(340)]


def test_loan_totals_segmented_equal_plain(spark):
    from tableflow.operators.ordered import ordered_scan

    df = _schedule(spark)
    sums = {"pt": "principal_payment"}
    plain = ordered_scan(df, ["number"], ["loan_id", "scenario"], sums=sums, cut_points=[])
    seg = ordered_scan(df, ["number"], ["loan_id", "scenario"], sums=sums, cut_points=[1.5, 3.0])
    key = ["scenario", "number"]
    assert [tuple(r) for r in plain.orderBy(*key).select(*key, "pt").collect()] == \
        [tuple(r) for r in seg.orderBy(*key).select(*key, "pt").collect()]


def test_loan_terms_golden(spark):
    d = Decimal
    terms = spark.createDataFrame([
        (1, 1, 1, 360, d(10000), d(0), d(500), d(3600000), d("0.05")),
        (2, 1, 2, 120, d(150000), d(150000), d(15000), d(3600000), d("0.05")),
        (3, 1, 3, 120, d(120000), d(120000), d(15000), d(3600000), d("0.05")),
    ], "term_id bigint, loan_id bigint, scenario int, periods int, payment decimal(18,2), principal decimal(18,2), "
       "interest decimal(18,2), opening decimal(18,2), rate decimal(9,4)")

    def last_rows(across):
        out = loans.expand_schedule(terms, across_scenarios=across)
        last = out.groupBy("scenario").agg(F.max_by(F.struct("balance", "principal_total", "interest_total"),
                                                    "number").alias("r"))
        return {r.scenario: (float(r.r.balance), r.r.principal_total, r.r.interest_total) for r in last.collect()}

    assert last_rows(False) == {1: (3600000.0, 0.0, 180000.0), 2: (-14400000.0, 18000000.0, 1800000.0),
                                3: (-10800000.0, 14400000.0, 1800000.0)}
    across = last_rows(True)
    assert across[2][1:] == (18000000.0, 1980000.0) and across[3][1:] == (32400000.0, 3780000.0)


def test_catalog_golden(spark):
    at = datetime(2024, 3, 1, tzinfo=timezone.utc)
    incoming = spark.createDataFrame([("7", "1", "4", t, "Au", at) for t in ("news", "News", "sport", None)],
                                     "id string, category_id string, rate string, title string, author string, "
                                     "landed_at timestamp")
    assert len(SEED_ROWS) + incoming.where(F.col("title") == "news").count() == 4
    later = datetime(2024, 3, 2, tzinfo=timezone.utc)
    rows = spark.createDataFrame([(7, 1, 4, "news", "Au", at), (7, 1, 5, "news", "Au", later),
                                  (8, 2, None, "x", None, at), (8, 2, 3, "x", None, at)],
                                 "id int, category_id int, rate int, title string, author string, landed_at timestamp")
    merged = {r.id: r.rate for r in merge_latest(rows).collect()}
    assert merged == {7: 5, 8: 3}


def test_infer_types_golden(spark):
    from tableflow.operators.profile import infer_types

    rows = [("1", "1", "1.5", "2024-01-01 10:00:00", " 7", None),
            ("-2", "99999999999", "1e3", "2024-02-29 23:59:59", "7", ""),
            ("", "", "x", "2024-02-30 00:00:00", "", None)]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string")
    got = {r.col_name: (r.inferred_type, r.considered) for r in infer_types(df).collect()}
    assert got == {"a": ("int", 2), "b": ("bigint", 2), "c": ("string", 3), "d": ("string", 3),
                   "e": ("string", 2), "f": ("string", 0)}
    valid_ts = df.where("d <> '2024-02-30 00:00:00'")
    assert {r.col_name: r.inferred_type for r in infer_types(valid_ts, ["c", "d"]).collect()} == \
        {"c": "double", "d": "timestamp"}


def test_profiles_of_an_empty_table_are_zero(spark):
    from tableflow.operators.profile import missing_counts, null_counts

    empty = spark.createDataFrame([], "a string, b double")
    assert tuple(null_counts(empty).first()) == (0, 0)
    assert tuple(missing_counts(empty).first()) == (0, 0)
    assert sorted(tuple(r) for r in null_report(empty).collect()) == [("a", 0), ("b", 0)]


def test_quality_report_of_an_empty_log_is_zero(spark, tmp_path):
    from tableflow.sources.tables import SCHEMAS

    folder = str(tmp_path)
    spark.createDataFrame([], SCHEMAS["ticket_changes"]).write.parquet(f"{folder}/ticket_changes.parquet")
    row = tickets.ticket_log_quality_report(spark, folder).first()
    assert set(row.asDict().values()) == {0}
