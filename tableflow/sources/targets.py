"""Named tables that outlive a run: replaced, appended to, or merged by key.

A :class:`Target` is a database of the session's catalog. Every table name in it is a view of the table that holds
the current rows. A replacing or merging load first writes a new table, checks it, and only then points
the view to it. Readers therefore see all of a load or nothing of it, a merge can read the rows it replaces, and a
refused or failed load changes nothing. Former tables stay until somebody drops them (see :meth:`Target.former_tables`).

How long names are kept is up to the catalog: a shared metastore keeps them between sessions, the
built-in catalog as long as the session's application runs.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableflow.sources.sinks import LoadRefused, require_unique_keys, write_table
from tableflow.sources.tables import run_dir

# View property that names the table holding the current rows.
CURRENT = "tableflow.current"


class Target:
    """The named tables of one database, which is created when it does not exist (at ``location``, if given)."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark, self.database = spark, database
        where = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")

    def _full(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def _current(self, name: str) -> str:
        return self.spark.sql(f"SHOW TBLPROPERTIES {self._full(name)} ('{CURRENT}')").first()["value"]

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self._full(name))

    def read(self, name: str) -> DataFrame:
        """The current rows of a table."""
        return self.spark.table(self._full(self._current(name)))

    def former_tables(self, name: str) -> list[str]:
        """Full names of the tables that held earlier rows of ``name``; drop those that nobody reads any more."""
        kept = [t.name for t in self.spark.catalog.listTables(self.database, f"{name}__*")]
        return sorted(self._full(t) for t in kept if t != self._current(name))

    def replace(self, name: str, df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Make ``df`` the table's rows. With ``keys``, null or repeated keys refuse the load."""
        table = f"{name}__{uuid.uuid4().hex}"
        df.write.saveAsTable(self._full(table))
        if keys:
            try:
                require_unique_keys(self.spark.table(self._full(table)), keys)
            except LoadRefused:
                self.spark.sql(f"DROP TABLE {self._full(table)}")  # written a moment ago, never published
                raise
        self.spark.sql(f"CREATE OR REPLACE VIEW {self._full(name)} TBLPROPERTIES ('{CURRENT}' = '{table}') "
                       f"AS SELECT * FROM {self._full(table)}")
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add the rows of ``df`` to the table, columns matched by name; the first load creates it."""
        if not self.exists(name):
            return self.replace(name, df)
        df.select(*self.read(name).columns).write.insertInto(self._full(self._current(name)))
        return self.read(name)

    def merge(self, name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Put each row of ``df`` in the place of the row with the same ``keys``, or add it when there is none.

        Null or repeated keys in ``df`` refuse the load. Old and new rows meet in one aggregate by key.
        """
        if not self.exists(name):
            return self.replace(name, df, keys)
        columns = self.read(name).columns

        def tagged(rows: DataFrame, new: bool) -> DataFrame:
            return rows.select(F.struct(*columns).alias("row"), F.lit(new).alias("new"))

        both = tagged(self.read(name), False).unionAll(tagged(df, True))
        by_key = both.groupBy(*[F.col(f"row.{k}").alias(f"k{i}") for i, k in enumerate(keys)]).agg(
            F.max_by("row", "new").alias("row"), F.count_if("new").alias("new_rows"))
        # A key that the new rows repeat comes out twice, so that the check before publishing finds it.
        repeats = F.explode(F.array_repeat("row", F.greatest(F.lit(1), F.least(F.lit(2), F.col("new_rows").cast("int")))))
        return self.replace(name, by_key.select(repeats.alias("row")).select("row.*"), keys)


def load(df: DataFrame, job: str, target: Target | None = None) -> DataFrame:
    """Replace the table named after ``job`` in ``target``; without one, write to a folder of this run."""
    if target is None:
        return write_table(df, f"{run_dir(df.sparkSession, job)}/{job}")
    return target.replace(job, df)
