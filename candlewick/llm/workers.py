"""What Python workers need before they process texts."""

from __future__ import annotations

from pyspark.sql import SparkSession

from candlewick.session import ship_package

_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package and bound the memory of a batch.

    Spark's default of 10,000 rows suits numbers; as many documents take hundreds of
    megabytes on both sides. A value that the session sets itself stays.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_ROWS) == "10000":
        spark.conf.set(_BATCH_ROWS, "1000")
