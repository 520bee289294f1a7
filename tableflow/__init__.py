"""tableflow: composable PySpark jobs that turn messy operational extracts into clean tables.

The package is organised as:

* ``functions``  -- column-level helpers (lenient number parsing, text rules, UTC rendering, JSON leaves);
* ``operators``  -- DataFrame-to-DataFrame building blocks (ordered scans, profiles, reshaping);
* ``sources``    -- readers and writers (Parquet tables, CSV, JSON payloads, workbooks, JDBC);
* ``plans``      -- the end-to-end jobs, one module per domain;
* ``streaming``  -- incremental versions of jobs that keep a target table current.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
