"""CSV files read back to the rows they were written from."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from candlewick.sources import csv_files
from candlewick.sources.tables import read_table


def test_export_files_read_back(spark, sf01):
    rows = (read_table(spark, sf01, "bar_exports").dropDuplicates(["file_name", "line_no"])
            .orderBy("file_name", "line_no").collect())
    folder = tempfile.mkdtemp(prefix="candlewick-csv-")
    by_file: dict[str, list] = {}
    for r in rows:
        by_file.setdefault(r["file_name"], []).append(r)
    expected = set()
    for name, rs in by_file.items():
        path = os.path.join(folder, os.path.basename(name))
        with open(path, "w") as fh:
            fh.write(",".join(csv_files.EXPORT_FIELDS) + "\n")
            for i, r in enumerate(rs, start=2):
                vals = [r[c] for c in csv_files.EXPORT_FIELDS]
                fh.write(",".join(f'"{v}"' if ("," in v or v.strip() != v) else v for v in vals) + "\n")
                expected.add((os.path.basename(name), i, *vals))
    got = csv_files.read_export_files(spark, folder).withColumn(
        "file_name", F.element_at(F.split("file_name", "/"), -1))
    assert {tuple(r) for r in got.collect()} == expected


def test_a_large_file_is_read_by_many_tasks(spark):
    folder = tempfile.mkdtemp(prefix="candlewick-split-")
    # Made-up lines: empty ones, both line ends, one longer than several splits, no end after the last.
    texts = {"a.csv": ["" if k % 97 == 0 else f"{k}," + "x" * (k % 50) for k in range(1, 20_000)],
             "b.csv": ["head", "y" * 100_000, "", "tail"], "c.csv": [""]}
    for name, lines in texts.items():
        with open(os.path.join(folder, name), "w", newline="") as fh:
            fh.write(("\r\n" if name == "a.csv" else "\n").join(lines))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert spark.read.text(folder).rdd.getNumPartitions() > 20
        got = csv_files.csv_lines(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    want = [(name, k, line) for name, lines in texts.items() for k, line in enumerate(lines, 1) if line]
    assert sorted((os.path.basename(r.file_name), r.line_no, r.line) for r in got) == sorted(want)


def test_training_log_files(spark):
    folder = tempfile.mkdtemp(prefix="candlewick-log-")
    # A made-up sparse training log in the layout such files have.
    with open(os.path.join(folder, "metrics.csv"), "w") as fh:
        fh.write("epoch,lr-Adam,train_loss,train_loss_epoch,val_loss,step\n")
        fh.write("0,0.01,,,,0\n0,,1.5,,,10\n0,,,1.4,1.3,19\n1,,1.2,,,20\n")
    log = csv_files.read_training_log_files(spark, folder).orderBy("step").collect()
    assert [r["step"] for r in log] == [0, 10, 19, 20]
    assert log[0]["lr_adam"] == 0.01 and log[0]["lr"] is None
    assert log[2]["val_loss"] == 1.3 and log[3]["epoch"] == 1
