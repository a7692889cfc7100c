"""Ready-to-run jobs over a data directory, each a function `(spark, data_dir) -> DataFrame`.

Jobs only connect sources to operators. Jobs that write output use a fresh workspace under
`spark.checkpoint.dir`, then read the output back and return it. Where a job's result can be
expressed in SQL, `sql/` contains an independent DuckDB reference query.
"""

from datetime import datetime, timezone

# Snapshot time of the stored tables in a data directory, and the start time of its topics.
AS_OF = datetime(2025, 1, 1, tzinfo=timezone.utc)

SEED = 42
