"""Loan repayment schedules and terms: staging, cumulative totals, scenario comparison and checks.

Schedules come from workbook sheets, one sheet per repayment scenario (``General`` is the base plan).
Rows that repeat exactly are copies and are kept once before any other step. Money stays decimal end
to end, so totals are exact.

Scale notes. Running totals per series are plain windows, as a series is bounded by its months; the
book-wide running total is a segmented scan (:func:`tableflow.operators.ordered.ordered_scan`). Expanding terms
needs no window at all: payment parts are constant per period, so the total after ``n`` periods is
``n`` times the part, plus, across scenarios, a per-loan offset computed on the small terms table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableflow.operators.clean import first_failure
from tableflow.operators.ordered import bucket_by_cut_points, first_n, ordered_scan, range_cut_points, rows_per_segment_for
from tableflow.operators.reshape import expand_periods, to_series
from tableflow.sources.sinks import cast_to_schema, load_keyed, write_table
from tableflow.sources.tables import read_table, run_dir
from tableflow.sources.targets import Target, load

BASE_SHEET = "General"
SCHEDULE_COLUMNS = ["loan_id", "number", "month", "payment_amount", "principal_payment",
                    "interest_payment", "balance"]
STAGED_SCHEDULE_DDL = (
    "loan_id BIGINT, scenario STRING, number INT, month DATE, payment_amount DECIMAL(18,2), "
    "principal_payment DECIMAL(18,2), interest_payment DECIMAL(18,2), balance DECIMAL(18,2)"
)
TOTAL = "decimal(28,2)"


SCHEDULE_KEY = ["loan_id", "sheet", "number"]


def schedule_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule rows with exact repeats kept once.

    Rows equal in (loan, sheet, number) are copies of one another, so de-duplicating on that key
    is the same as on every column; it lets each job read only the columns it uses.
    """
    return read_table(spark, data_dir, "loan_schedule").dropDuplicates(SCHEDULE_KEY)


def cumulative_totals(rows: DataFrame, series: list[str], keep_nulls: bool = False) -> DataFrame:
    """Add ``interest_total`` and ``principal_total``: running sums within ``series`` by number.

    Null amounts are skipped (a total is null only while every amount so far is null); with
    ``keep_nulls`` a row whose own amount is null shows a null total instead. A series has at most 1,200
    months, so it is never cut.
    """
    out = ordered_scan(rows, ["number"], series,
                       sums={"interest_total": "interest_payment", "principal_total": "principal_payment"},
                       cut_points=[])
    if keep_nulls:
        out = out.withColumns({
            "interest_total": F.when(F.col("interest_payment").isNotNull(), F.col("interest_total")),
            "principal_total": F.when(F.col("principal_payment").isNotNull(), F.col("principal_total")),
        })
    return out.withColumns({c: F.col(c).cast(TOTAL) for c in ("interest_total", "principal_total")})


def base_cumulative(spark: SparkSession, data_dir: str, limit: int | None = 1000,
                    keep_nulls: bool = False) -> DataFrame:
    rows = schedule_rows(spark, data_dir).where(F.col("sheet") == BASE_SHEET)
    if limit is not None:
        rows = first_n(rows, limit, ["number"], ["loan_id"])
    out = cumulative_totals(rows.select(*SCHEDULE_COLUMNS), ["loan_id"], keep_nulls)
    return out.select(*SCHEDULE_COLUMNS, "interest_total", "principal_total")


def loan_cumulative(spark: SparkSession, data_dir: str, limit: int = 1000, target: Target | None = None) -> DataFrame:
    """Job: cumulative interest and principal paid over each loan's first ``limit`` base payments,
    appended to the target's table (a new one without ``target``)."""
    rows = base_cumulative(spark, data_dir, limit)
    return load(rows, "loan_cumulative") if target is None else target.append("loan_cumulative", rows)


def loan_cumulative_keep_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: cumulative totals over whole base schedules with gaps at missing amounts; replaces the target."""
    target = f"{run_dir(spark, 'loan_cumulative_keep_nulls')}/loan_cumulative"
    return write_table(base_cumulative(spark, data_dir, None, keep_nulls=True), target)


def loan_scenarios(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """First ``n`` payments of every scenario of every loan with per-scenario cumulative totals."""
    rows = first_n(schedule_rows(spark, data_dir), n, ["number"], ["loan_id", "sheet"])
    rows = rows.select(*SCHEDULE_COLUMNS, F.col("sheet").alias("scenario"))
    out = cumulative_totals(rows, ["loan_id", "scenario"])
    return out.select(*SCHEDULE_COLUMNS, "scenario", "interest_total", "principal_total")


def loan_series_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative interest and principal as tidy ``(loan_id, number, metric, value)`` rows."""
    wide = base_cumulative(spark, data_dir, 1000)
    return to_series(wide, ["loan_id", "number"], ["interest_total", "principal_total"])


def loan_schedule_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: load schedules into a typed table keyed by (loan, scenario, number).

    Rows that repeat as a whole are kept once. The key is then validated before anything is written; a
    null key, or rows that share a key but differ elsewhere, refuse the load and leave the target as it
    was. The target is then replaced with the declared column types.
    """
    rows = read_table(spark, data_dir, "loan_schedule").dropDuplicates()
    staged = cast_to_schema(rows.withColumnRenamed("sheet", "scenario"), STAGED_SCHEDULE_DDL)
    target = f"{run_dir(spark, 'loan_schedule_stage')}/loan_schedule"
    return load_keyed(staged, target, ["loan_id", "scenario", "number"])


def loan_scenario_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loan and scenario: length, totals, last month and interest saved against the base plan."""
    per = (schedule_rows(spark, data_dir)
           .groupBy("loan_id", F.col("sheet").alias("scenario"))
           .agg(F.count(F.lit(1)).alias("payments"),
                F.max("number").alias("last_number"),
                F.sum("interest_payment").cast(TOTAL).alias("total_interest"),
                F.sum("principal_payment").cast(TOTAL).alias("total_principal"),
                F.sum("payment_amount").cast(TOTAL).alias("total_paid"),
                F.max("month").alias("last_month")))
    # A loan has a handful of scenarios: this window runs over the aggregated rows only.
    base = F.max(F.when(F.col("scenario") == BASE_SHEET, F.col("total_interest"))).over(
        Window.partitionBy("loan_id"))
    saved = F.when(F.col("scenario") == BASE_SHEET,
                   F.when(F.col("total_interest").isNotNull(), F.lit(0).cast("decimal(29,2)")))
    saved = saved.otherwise((base - F.col("total_interest")).cast("decimal(29,2)"))
    return per.withColumn("interest_saved", saved)


def loan_payoff_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loan and scenario, the first payment number (and its month) whose balance is at most zero."""
    paid_off = F.col("balance").isNotNull() & (F.col("balance") <= 0)
    return (schedule_rows(spark, data_dir)
            .groupBy("loan_id", F.col("sheet").alias("scenario"))
            .agg(F.min_by(F.struct("number", "month"), F.when(paid_off, F.col("number"))).alias("_p"))
            .select("loan_id", "scenario", F.col("_p.number").alias("payoff_number"),
                    F.col("_p.month").alias("payoff_month")))


def portfolio_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book-wide running totals of principal and interest in (month, loan, number) order.

    A keyless segmented scan: rows are cut into month ranges, summed within each range in parallel,
    and offset by the totals of earlier ranges; no task ever holds the whole book. When single months outgrow
    a segment, each is cut into ranges of loans as well.
    """
    rows = (schedule_rows(spark, data_dir)
            .where((F.col("sheet") == BASE_SHEET) & F.col("month").isNotNull())
            .select("loan_id", "number", "month", "principal_payment", "interest_payment",
                    F.unix_date("month").alias("_day")))
    stats = read_table(spark, data_dir, "loan_schedule").where(F.col("month").isNotNull()).select(
        F.unix_date("month").alias("_day"), "loan_id")
    largest = stats.groupBy("_day").count().agg(F.max("count")).first()[0] or 0
    budget, how = rows_per_segment_for(spark), {"segment_by": "_day", "stats": stats}
    if largest > budget:
        loans = range_cut_points(stats, "loan_id", max(1, stats.count() * budget // largest))
        rows, how = bucket_by_cut_points(rows, "loan_id", loans, "_loans"), {"segments": F.struct("_day", "_loans")}
    out = ordered_scan(rows, ["_day", "loan_id", "number"],
                       sums={"principal_to_date": "principal_payment", "interest_to_date": "interest_payment"}, **how)
    return out.select("loan_id", "number", "month",
                      F.col("principal_to_date").cast(TOTAL).alias("principal_to_date"),
                      F.col("interest_to_date").cast(TOTAL).alias("interest_to_date"))


def loan_schedule_consistency(spark: SparkSession, data_dir: str, tolerance: float = 0.01) -> DataFrame:
    """Job: quarantine rows whose payment is not principal plus interest, or whose balance does not
    follow from the previous payment's balance."""
    rows = schedule_rows(spark, data_dir).withColumnRenamed("sheet", "scenario")
    scan = ordered_scan(rows, ["number"], ["loan_id", "scenario"],
                        prevs={"_prev_number": "number", "_prev_balance": "balance"}, cut_points=[])
    tol = F.lit(tolerance).cast("decimal(18,2)")
    split_sum = (F.col("principal_payment") + F.col("interest_payment")).cast(TOTAL)
    split_bad = (F.col("payment_amount").isNotNull() & F.col("principal_payment").isNotNull()
                 & F.col("interest_payment").isNotNull()
                 & (F.abs(F.col("payment_amount") - split_sum) > tol))
    step = (F.col("_prev_balance") - F.col("principal_payment")).cast(TOTAL)
    step_bad = ((F.col("_prev_number") == F.col("number") - 1) & F.col("_prev_balance").isNotNull()
                & F.col("balance").isNotNull() & F.col("principal_payment").isNotNull()
                & (F.abs(F.col("balance") - step) > tol))
    checks = F.array(
        F.when(split_bad, F.struct(F.lit("payment_split").alias("failed_check"), split_sum.alias("expected"),
                                   F.col("payment_amount").alias("actual"))),
        F.when(step_bad, F.struct(F.lit("balance_step").alias("failed_check"), step.alias("expected"),
                                  F.col("balance").alias("actual"))),
    )
    failed = (scan.select("loan_id", "scenario", "number", F.explode(checks).alias("c"))
              .where(F.col("c").isNotNull())
              .select("loan_id", "scenario", "number", "c.failed_check", "c.expected", "c.actual"))
    return write_table(failed, f"{run_dir(spark, 'loan_schedule_consistency')}/schedule_quarantine")


def repair_schedules(rows: DataFrame) -> DataFrame:
    """Fill missing amounts and dates of ``rows`` (one per loan_id, scenario and number) from the cells around them.

    Principal comes from the balances around it or from payment less interest, balances are carried on from the
    last known one or else back from the next, interest and payment follow from the other two, and a month from the
    nearest row that has one. ``filled`` names the columns filled in a row. What cannot be worked out stays null.

    A carried balance is the known one less all principal since, so it takes a running sum and no loop. A run ends where a
    number or a principal is missing. A series is bounded by its months, so its windows are too.
    """
    series = ["loan_id", "scenario"]
    onward, backward = (Window.partitionBy(*series).orderBy(o) for o in (F.asc("number"), F.desc("number")))

    def carried(df: DataFrame, order: Window, step: int, change: Column) -> DataFrame:
        """Add ``change`` row by row to the last known balance in ``order``."""
        linked = (F.lag("number").over(order) + step == F.col("number")) & change.isNotNull()
        starts = F.col("balance").isNotNull() | ~F.coalesce(linked, F.lit(False))
        df = df.withColumn("change", change).withColumn("starts", starts)
        df = df.withColumn("run", F.sum(F.col("starts").cast("int")).over(order))
        known = F.sum(F.when(F.col("starts"), F.col("balance")).otherwise(F.col("change")))
        has_start = F.max(F.when(F.col("starts"), F.col("balance").isNotNull()))
        run = Window.partitionBy(*series, "run").orderBy(F.asc("number") if step > 0 else F.desc("number"))
        return df.withColumn("balance", F.when(has_start.over(run), known.over(run)).cast(TOTAL)).drop("change", "starts", "run")

    amounts = ["payment_amount", "principal_payment", "interest_payment", "balance"]
    read = rows.select(*series, "number", "month", *(F.col(c).cast(TOTAL).alias(c) for c in amounts),
                       *(F.col(c).isNull().alias(f"no_{c}") for c in ["month", *amounts]))
    before = F.when(F.lag("number").over(onward) == F.col("number") - 1, F.lag("balance").over(onward))
    out = read.withColumn("principal_payment", F.coalesce(
        "principal_payment", before - F.col("balance"), F.col("payment_amount") - F.col("interest_payment")).cast(TOTAL))
    out = carried(out, onward, 1, -F.col("principal_payment"))
    out = carried(out, backward, -1, F.lag("principal_payment").over(backward))
    out = out.withColumn("interest_payment", F.coalesce(
        "interest_payment", F.col("payment_amount") - F.col("principal_payment")).cast(TOTAL))
    out = out.withColumn("payment_amount", F.coalesce(
        "payment_amount", F.col("principal_payment") + F.col("interest_payment")).cast(TOTAL))
    dated = F.when(F.col("month").isNotNull(), F.struct("number", "month"))
    out = out.withColumns({"earlier": F.last(dated, True).over(onward), "later": F.last(dated, True).over(backward)})
    nearer = F.col("number") - F.col("earlier.number") <= F.col("later.number") - F.col("number")
    nearest = F.when(F.col("later").isNull() | nearer, F.col("earlier")).otherwise(F.col("later"))
    out = out.withColumn("month", F.add_months(nearest["month"], F.col("number") - nearest["number"]))
    names = sorted(["month", *amounts])
    filled = F.array_compact(F.array(*(F.when(F.col(f"no_{c}") & F.col(c).isNotNull(), F.lit(c)) for c in names)))
    return out.select(*series, "number", "month", *amounts, filled.alias("filled")).select(
        *series, "number", "month", "payment_amount", "principal_payment", "interest_payment", "balance", "filled")


def loan_schedule_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete hand-kept schedules and say which cells were filled."""
    return repair_schedules(schedule_rows(spark, data_dir).withColumnRenamed("sheet", "scenario"))


def loan_effective_rate(spark: SparkSession, data_dir: str, iterations: int = 120) -> DataFrame:
    """Effective monthly rate of each complete schedule: the r in [0, 1] whose discounted payments
    equal the opening debt, found by safeguarded Newton iteration inside the JVM.

    A schedule qualifies when its numbers are exactly 1..N, row 1 has balance and principal, and
    no payment is missing. Each schedule's payments are gathered into one array (a schedule is
    bounded by its term in months). Every iteration evaluates the discounted sum and its derivative
    in one pass over the array and keeps a bracket [lo, hi] around the root. Newton steps alternate with
    halving the bracket, which Newton alone would narrow very slowly when most is paid at the end, and a
    schedule is done as soon as a Newton step no longer moves the rate. All of it runs as higher-order
    functions, so no Python runs on the executors.
    """
    rows = schedule_rows(spark, data_dir)
    per = (rows.groupBy("loan_id", F.col("sheet").alias("scenario"))
           .agg(F.count(F.lit(1)).alias("n"), F.min("number").alias("lo"), F.max("number").alias("hi"),
                F.count("payment_amount").alias("paid"),
                F.max(F.when(F.col("number") == 1, F.col("balance") + F.col("principal_payment"))).alias("opening"),
                F.collect_list(F.struct(F.col("number").cast("double").alias("k"),
                                        F.col("payment_amount").cast("double").alias("p"))).alias("flows"))
           .where((F.col("lo") == 1) & (F.col("hi") == F.col("n")) & (F.col("paid") == F.col("n"))
                  & F.col("opening").isNotNull()))
    target = F.col("opening").cast("double")

    def value_and_slope(rate: Column) -> Column:
        """(sum of p / (1+r)^k - opening, its derivative in r) in one pass."""
        zero = F.struct(F.lit(0.0).alias("f"), F.lit(0.0).alias("d"))

        def add(acc: Column, x: Column) -> Column:
            disc = F.pow(F.lit(1.0) + rate, -x["k"])
            return F.struct((acc["f"] + x["p"] * disc).alias("f"),
                            (acc["d"] - x["k"] * x["p"] * disc / (F.lit(1.0) + rate)).alias("d"))

        return F.aggregate("flows", zero, add, lambda acc: F.struct(
            (acc["f"] - target).alias("f"), acc["d"].alias("d")))

    def step(b: Column, i: Column) -> Column:
        def advance(fd: Column) -> Column:
            above = fd["f"] > 0  # still too much present value: the root lies to the right
            lo = F.when(above, b["r"]).otherwise(b["lo"])
            hi = F.when(above, b["hi"]).otherwise(b["r"])
            newton = b["r"] - F.try_divide(fd["f"], fd["d"])  # null (so: bisect) on a flat slope
            settled = F.coalesce(F.abs(newton - b["r"]) <= 1e-16 + 4e-16 * b["r"], F.lit(False))
            inside = (fd["d"] < 0) & (newton >= lo) & (newton <= hi) & (i % 2 == 1)
            nxt = F.when((fd["f"] == 0) | settled, b["r"]).when(inside, newton).otherwise((lo + hi) / 2)
            done = (fd["f"] == 0) | settled | (hi - lo <= 1e-16)
            return F.struct(lo.alias("lo"), hi.alias("hi"), nxt.alias("r"), done.alias("done"))

        # A one-element transform binds the pass over the payments to a variable, so it runs once.
        return F.when(b["done"], b).otherwise(F.transform(F.array(value_and_slope(b["r"])), advance)[0])

    start = F.struct(F.lit(0.0).alias("lo"), F.lit(1.0).alias("hi"), F.lit(0.0).alias("r"),
                     F.lit(False).alias("done"))
    solved = F.aggregate(F.sequence(F.lit(1), F.lit(iterations)), start, step)["r"]
    solvable = (value_and_slope(F.lit(0.0))["f"] >= 0) & (value_and_slope(F.lit(1.0))["f"] <= 0)
    rate = F.when(solvable, solved)
    return per.select("loan_id", "scenario", F.col("n").cast("int").alias("payments"),
                      F.col("opening").cast(TOTAL).alias("opening"),
                      rate.alias("monthly_rate"), (rate * 12).alias("annual_rate"))


# ------------------------------------------------------------------------------------ loan terms

def _terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_terms")


def term_rejects(terms: DataFrame) -> DataFrame:
    reason = first_failure([
        ("missing_periods", F.col("periods").isNull()),
        ("bad_periods", F.col("periods") < 1),
        ("missing_payment", F.col("payment").isNull()),
        ("missing_opening", F.col("opening").isNull()),
    ])
    return terms.withColumn("reason", reason).where(F.col("reason").isNotNull()) \
                .select("term_id", "loan_id", "scenario", "reason")


def loan_terms_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: quarantine loan terms that cannot be expanded, with the first reason."""
    return write_table(term_rejects(_terms(spark, data_dir)),
                       f"{run_dir(spark, 'loan_terms_rejects')}/loan_terms_quarantine")


def expand_schedule(terms: DataFrame, across_scenarios: bool = False) -> DataFrame:
    """Expand each valid term into periods 1..periods with constant parts, the balance and
    cumulative totals (exact, rounded half to even to whole units, as double).

    Totals restart per (loan, scenario); with ``across_scenarios`` they run on across a loan's
    scenarios in scenario order, via per-term offsets computed on the terms table before the explode.
    """
    valid = terms.where((F.col("periods") >= 1) & F.col("payment").isNotNull())
    if across_scenarios:
        w = Window.partitionBy("loan_id").orderBy("scenario").rowsBetween(Window.unboundedPreceding, -1)
        valid = valid.withColumns({
            "_p0": F.coalesce(F.sum(F.col("periods") * F.col("principal")).over(w), F.lit(0)),
            "_i0": F.coalesce(F.sum(F.col("periods") * F.col("interest")).over(w), F.lit(0)),
        })
    else:
        valid = valid.withColumns({"_p0": F.lit(0), "_i0": F.lit(0)})
    rows = expand_periods(valid, "periods", "number")

    def total(offset: str, part: str) -> Column:
        exact = (F.col(offset) + F.col("number") * F.col(part)).cast("decimal(38,2)")
        return F.bround(exact, 0).cast("double")

    return rows.select(
        "loan_id", "scenario", F.col("number").cast("int").alias("number"),
        F.concat(F.lit("Month "), F.col("number").cast("string")).alias("month_label"),
        "payment", "principal", "interest",
        (F.col("opening") - F.col("number") * F.col("principal")).cast("decimal(28,2)").alias("balance"),
        total("_p0", "principal").alias("principal_total"),
        total("_i0", "interest").alias("interest_total"),
    )


def loan_schedule_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: expand loan terms into monthly rows, totals restarting per scenario; replaces the target."""
    target = f"{run_dir(spark, 'loan_schedule_expand')}/loan_schedule_generated"
    return write_table(expand_schedule(_terms(spark, data_dir)), target)


def loan_schedule_expand_across(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan term expansion whose totals run on across a loan's scenarios."""
    return expand_schedule(_terms(spark, data_dir), across_scenarios=True)


def amortization(terms: DataFrame) -> DataFrame:
    """Month-by-month repayment of each term with interest charged on the debt still left.

    Interest due is the debt times a twelfth of the yearly rate, rounded half to even to cents; the payment covers it first
    and then the debt. Every month needs the rounded debt of the month before, which no window can give, so a
    term's balances are worked out one after the other in an array, of one number per month. All else follows from the balances
    before and after a month: every payment but the last is paid in full. Terms without a positive payment, opening debt and
    number of periods, or with a negative rate, give nothing.
    """
    money = "decimal(18,2)"
    valid = terms.where("periods >= 1 AND payment > 0 AND opening > 0 AND rate >= 0")

    def interest(debt: Column) -> Column:
        return F.least(F.bround(debt * F.col("rate") / 12, 2), F.col("payment")).cast(money)

    def month(before: Column) -> Column:
        paid_back = F.least(F.col("payment") - interest(before), before)
        return F.struct(before.alias("before"), (before - paid_back).cast(money).alias("balance"))

    def next_month(months: Column, _: Column) -> Column:
        debt = F.element_at(months, -1)["balance"]
        return F.when(debt > 0, F.concat(months, F.array(month(debt)))).otherwise(months)

    months = F.aggregate(F.sequence(F.lit(2), F.col("periods") + 1), F.array(month(F.col("opening"))),
                         lambda done, i: F.when(i > F.col("periods"), done).otherwise(next_month(done, i)))
    rows = valid.select("term_id", "loan_id", "scenario", "payment", "rate", "opening",
                        F.posexplode(months).alias("_i", "_m")).withColumns({
        "interest": interest(F.col("_m.before")), "principal": (F.col("_m.before") - F.col("_m.balance")).cast(money)})
    paid = (F.col("principal") + F.col("interest")).cast(money)
    return rows.select(
        "term_id", "loan_id", "scenario", (F.col("_i") + 1).alias("number"), paid.alias("payment"), "principal", "interest",
        F.col("_m.balance").alias("balance"),
        (F.col("_i").cast("decimal(10,0)") * F.col("payment") + paid - F.col("opening") + F.col("_m.balance")).cast(TOTAL).alias("interest_total"))


def loan_amortization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repayment of every loan scenario by month, until the debt is paid or the term ends."""
    return amortization(_terms(spark, data_dir))


def loan_schedule_vs_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each schedule with the agreed terms of its loan and sheet, to find schedules that deviate.

    A term's payments are constant and numbered from 1, so its totals are ``periods`` times a part and need no
    expansion. Join and totals share one partitioning by (loan, sheet), of at most 1,200 payments each.
    """
    terms = read_table(spark, data_dir, "loan_sheet_terms").where((F.col("periods") >= 1) & F.col("payment").isNotNull())

    def agreed(part: str) -> Column:
        return F.max((F.col("periods") * F.col(part)).cast(TOTAL))

    differs = (F.col("number").between(1, F.col("periods"))
               & (F.abs(F.col("payment_amount") - F.col("payment")) > F.lit("0.01").cast("decimal(3,2)")))
    totals = (schedule_rows(spark, data_dir)
              .join(terms.select("loan_id", "sheet", "periods", "payment", "principal", "interest"), ["loan_id", "sheet"], "full")
              .groupBy("loan_id", "sheet").agg(
                  F.count("number").alias("schedule_payments"),
                  F.coalesce(F.max("periods"), F.lit(0)).cast("long").alias("term_payments"),
                  F.sum("principal_payment").alias("schedule_principal"), agreed("principal").alias("term_principal"),
                  F.sum("interest_payment").alias("schedule_interest"), agreed("interest").alias("term_interest"),
                  F.count(F.when(differs, 1)).alias("differing_payments"),
                  F.min(F.when(differs, F.col("number"))).alias("first_difference")))
    return totals.select(
        "loan_id", F.col("sheet").alias("scenario"), "schedule_payments", "term_payments", "schedule_principal", "term_principal",
        (F.col("schedule_principal") - F.col("term_principal")).alias("principal_gap"), "schedule_interest", "term_interest",
        (F.col("schedule_interest") - F.col("term_interest")).alias("interest_gap"), "differing_payments", "first_difference")
