"""Jobs over sparse training logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import training_log
from candlewick.sources.tables import read_table


def epoch_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per run and epoch with the last logged value of each metric."""
    return training_log.epoch_table(read_table(spark, data_dir, "training_log"))


def training_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epochs, best validation loss and last-epoch losses per run."""
    return training_log.training_summary(epoch_table(spark, data_dir))


# SQL (DuckDB, tables as views under their names) stating the same
# results, used by the tests.

def _last_sql(col: str) -> str:
    return f"arg_max({col}, (step, {col})) FILTER (WHERE {col} IS NOT NULL)"


EPOCH_TABLE_SQL = f"""
SELECT run_id, epoch, {_last_sql('train_loss')} AS train_loss,
       {_last_sql('train_loss_epoch')} AS train_loss_epoch, {_last_sql('val_loss')} AS val_loss,
       coalesce({_last_sql('lr')}, {_last_sql('lr_adam')}, {_last_sql('lr_adamw')}) AS lr
FROM training_log GROUP BY ALL
"""

TRAINING_SUMMARY_SQL = f"""
WITH e AS ({EPOCH_TABLE_SQL})
SELECT run_id, CAST(count(*) AS BIGINT) AS epochs, min(val_loss) AS best_val_loss,
       arg_min(epoch, (val_loss, epoch)) FILTER (WHERE val_loss IS NOT NULL) AS best_epoch,
       max(epoch) AS last_epoch, arg_max_null(train_loss_epoch, epoch) AS last_train_loss_epoch,
       arg_max_null(val_loss, epoch) AS last_val_loss
FROM e GROUP BY run_id
"""
