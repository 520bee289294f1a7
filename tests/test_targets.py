"""Named targets keep their tables between runs: replaced, appended to, merged by key, refused as a whole."""

import uuid
from datetime import datetime

import pytest

from tableflow.plans.warehouse import warehouse_refresh
from tableflow.sources.sinks import LoadRefused
from tableflow.sources.targets import Target


@pytest.fixture
def target(spark, tmp_path):
    return Target(spark, f"t_{uuid.uuid4().hex}", str(tmp_path / "db"))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def frame(spark, *values):
    return spark.createDataFrame(list(values), "row int, new string, v int")


def test_replace_append_and_merge(spark, target):
    first = frame(spark, (1, "a", 10), (2, "b", 20))
    assert rows(target.replace("t", first)) == [(1, "a", 10), (2, "b", 20)]
    assert rows(target.append("t", first.select("v", "new", "row"))) == [(1, "a", 10)] * 2 + [(2, "b", 20)] * 2
    before = target.read("t")
    assert rows(target.replace("t", first)) == [(1, "a", 10), (2, "b", 20)]
    assert before.count() == 4 and len(target.former_tables("t")) == 1  # readers of the former rows are not disturbed
    merged = target.merge("t", frame(spark, (2, "b", None), (2, "c", 5)), ["row", "new"])
    assert rows(merged.na.fill(-1)) == [(1, "a", 10), (2, "b", -1), (2, "c", 5)]
    assert rows(spark.table(f"{target.database}.t").na.fill(-1)) == rows(merged.na.fill(-1))
    # Another object for the same database, as in a later run, finds the tables.
    assert rows(Target(spark, target.database).append("t", frame(spark))) == rows(merged)


@pytest.mark.parametrize("bad", [[(3, "x", 1), (3, "x", 2)], [(None, "x", 1)]])
def test_a_refused_load_changes_nothing(spark, target, bad):
    with pytest.raises(LoadRefused):
        target.merge("t", frame(spark, *bad), ["row"])
    assert not target.exists("t")
    target.merge("t", frame(spark, (1, "a", 10)), ["row"])
    with pytest.raises(LoadRefused):
        target.merge("t", frame(spark, *bad), ["row"])
    assert rows(target.read("t")) == [(1, "a", 10)] and target.former_tables("t") == []


def test_rerun_of_all_loads(spark, small_dir):
    for r in warehouse_refresh(spark, small_dir).collect():
        assert r.first_rows > 0 and r.second_rows == r.first_rows * (2 if r.load_mode == "append" else 1), r


def test_an_old_extract_does_not_undo_a_correction(spark, target, tmp_path):
    from tableflow.plans.catalog import catalog_upsert_latest

    def landed(folder, rate, day):
        row = [("7", "1", rate, "news", "Ann", datetime(2024, 1, day))]
        spark.createDataFrame(row, "id string, category_id string, rate string, title string, author string, landed_at timestamp"
                              ).write.parquet(str(tmp_path / folder / "catalog_incoming.parquet"))
        return str(tmp_path / folder)

    old, new = landed("old", "3", 1), landed("new", "5", 2)
    for folder in (old, new, old):
        found = catalog_upsert_latest(spark, folder, target=target).collect()
    assert [(r.id, r.rate) for r in found] == [(7, 5)]


def test_late_landings_take_their_place_in_the_history(spark, target, tmp_path):
    from tableflow.plans.catalog import catalog_history

    landings = [("7", "1", rate, "news", "Ann", datetime(2024, 1, day)) for day, rate in ((1, "3"), (2, "3"), (4, "3"), (3, "5"), (6, None))]
    schema = "id string, category_id string, rate string, title string, author string, landed_at timestamp"
    folders = []
    for i, rows_of_load in enumerate([landings[2:3] + landings[4:], landings[:2], landings[3:4], landings[:2]]):
        spark.createDataFrame(rows_of_load, schema).write.parquet(str(tmp_path / f"l{i}" / "catalog_incoming.parquet"))
        folders.append(str(tmp_path / f"l{i}"))
    for folder in folders:
        found = catalog_history(spark, folder, target=target)
    assert [(r.version, r.rate, r.valid_from.day, r.valid_to and r.valid_to.day) for r in found.orderBy("version").collect()] == [
        (1, 3, 1, 3), (2, 5, 3, 4), (3, 3, 4, 6), (4, None, 6, None)]


def test_monthly_profiles_stay_within_their_limits(spark, target, small_dir, tmp_path):
    """Profiles of two loads, kept in the target, give the same months as one load of everything, within the stated error."""
    from pyspark.sql import functions as F

    from tableflow.plans.tickets import change_log_profile
    from tableflow.sources.tables import read_table

    log = read_table(spark, small_dir, "ticket_changes")
    for name, part in (("early", log.where("exported_at < '2024-05-10'")), ("all", log)):
        part.write.parquet(str(tmp_path / name / "ticket_changes.parquet"))
        found = change_log_profile(spark, str(tmp_path / name), target=target)
    got = {(r.month, r.column_name): r for r in found.collect()}
    exact = log.withColumn("month", F.trunc("exported_at", "month"))
    assert len(got) == 4 * exact.select("month").distinct().count()
    for column, size in (("objectid", "objectid"), ("restime", "restime"), ("fieldname", "length(fieldname)"), ("fieldvalue", "length(fieldvalue)")):
        for r in exact.groupBy("month").agg(F.count("*").alias("n"), F.count_if(F.col(column).isNull()).alias("nulls"), F.countDistinct(column).alias("d"),
                                            F.sort_array(F.collect_list(F.expr(size))).alias("sizes")).collect():
            g = got[r.month, column]
            assert (g.total_rows, g.nulls) == (r.n, r.nulls) and abs(g.distinct_values - r.d) <= max(1, 0.05 * r.d)
            for q, value in ((0.5, g.p50), (0.9, g.p90)):
                at_most, at_least = sum(s <= value for s in r.sizes), sum(s >= value for s in r.sizes)
                assert value in r.sizes and at_most >= (q - 0.01) * len(r.sizes) and at_least >= (0.99 - q) * len(r.sizes)
