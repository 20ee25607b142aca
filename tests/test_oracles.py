"""Each query against the SQL that states the same result, at sf0.01."""

from __future__ import annotations

import pytest

from candlewick.plans import (forecasts
                              )
from tests.conftest import assert_same_rows


CLASSIFICATION = [
    (forecasts.classification_metrics, forecasts.CLASSIFICATION_METRICS_SQL),
    (forecasts.roc_auc, forecasts.ROC_AUC_SQL),
    (forecasts.log_loss, forecasts.LOG_LOSS_SQL),
    (forecasts.threshold_scores, forecasts.THRESHOLD_SCORES_SQL),
]


@pytest.fixture(scope="module")
def duck_sf1():
    import os

    import duckdb

    from tests.conftest import TABLES, data_root
    root = os.path.join(data_root(), "sf0.1")
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con, root


@pytest.mark.parametrize("job,sql", CLASSIFICATION, ids=[c[0].__name__ for c in CLASSIFICATION])
def test_classification_matches_sql_where_runs_classify(spark, duck_sf1, job, sql):
    con, root = duck_sf1
    result = job(spark, root)
    assert result.count() > 0
    assert_same_rows(result, con.sql(sql))
