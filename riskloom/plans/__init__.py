"""Named queries: predefined jobs and reports over the tables in a data directory.

Each query takes a SparkSession and the directory path, and returns a DataFrame. Additional arguments are optional:

* `as_of` is the reference date for computing event age. It defaults to `REPORT_DATE`, so results are reproducible.
* `output` is the directory that a query writes to. It defaults to a new directory under `spark.checkpoint.dir`.
"""

from datetime import date

REPORT_DATE = date(2026, 7, 24)
