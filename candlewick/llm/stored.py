"""Tables kept between the steps of a job, in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from candlewick.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write the rows once as Parquet under the checkpoint folder and read them
    from there. Later steps neither recompute them nor depend on the executors
    that made them."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
