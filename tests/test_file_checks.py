"""Judging files by chunks and judging drops as a whole against the splitting of every record."""

from __future__ import annotations

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from order_lake.functions import csvtext
from order_lake.operators import file_checks, validation
from order_lake.sources import storage, tables

from .compare import assert_same_rows, rows_of

PIECES = st.sampled_from(["a", ",", '"', '""', "\n", "\r\n", "\r", "é", '"q"', '"x\n', 'y",'])
TEXTS = st.lists(st.lists(PIECES, max_size=14).map("".join), min_size=1, max_size=60)
HEADER = "Order ID,Order Date,Customer ID,Product ID,Sales\n"


@settings(max_examples=60, deadline=None, suppress_health_check=list(HealthCheck))
@given(TEXTS)
def test_counted_records_equal_split_ones(spark, texts):
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    split = csvtext.split_records(F.col("t"))
    found = rows.select("t", F.size(split).alias("n"), csvtext.count_records(F.col("t")).alias("counted"),
                        F.get(split, F.lit(0)).alias("first"), csvtext.first_record(F.col("t")).alias("head")).collect()
    assert [r for r in found if r["n"] != r["counted"] or r["first"] != r["head"]] == []


def test_chunks_give_the_verdicts_of_whole_files(spark):
    # Made-up files, some with quoted line breaks, open quotes, bad bytes or another header.
    lines = ['1,2,3,4,5', '"a\nb",2,"c ""d"",\n\ne",4,5', '', '"open, ', 'x"y,"z",1,2,3', "é" * 30, '"",,,,\r', ',"\n"']
    folder = storage.new_run_dir(spark, "test_chunks")
    os.makedirs(folder)
    bodies = ["\n".join(lines[(i * k) % 8] for k in range(40)) + "\n" * (i % 2) for i in range(1, 24)]
    files = {f"f{i}.csv": (HEADER + body).encode() for i, body in enumerate(bodies)}
    files |= {"bom.csv": b"\xef\xbb\xbf" + files["f1.csv"], "bad.csv": files["f2.csv"] + b"\xff", "head.csv": HEADER.encode(),
              "names.csv": b"order id, SALES \r\n1,2\n", "one.csv": b"\n"}
    for name, data in files.items():
        with open(f"{folder}/{name}", "wb") as out:
            out.write(data)
    whole = validation.judge(spark.createDataFrame(list(files.items()), "path string, content binary"))
    want = {r["path"]: (r["ok"], r["message"], r["n_rows"]) for r in whole.collect()}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100b")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        assert spark.read.text(folder).rdd.getNumPartitions() > 100
        got = {os.path.basename(r["path"]): (r["ok"], r["message"], r["n_rows"]) for r in file_checks.judge_files(spark, folder).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert got == want


def test_records_with_line_breaks_are_read_by_many_tasks(spark):
    # Made-up lines with quoted line breaks, doubled quotes, blank lines and missing fields.
    lines = ['1,2,3,4,5', '"a\nb",2,"c ""d"",\n\n\ne",4,5', '', '"long\n' + "x\n" * 150 + '",2,3,4,"5"', 'x"y," z ",1,2,3', "é,1", '"",,,"q\n""",', ',,,,"\n"']
    folder = storage.new_run_dir(spark, "test_records")
    os.makedirs(folder)
    body = HEADER + "".join(f"{lines[(i * i + i // 3) % 8]}\n" for i in range(80))
    files = {"lf.csv": body, "crlf.csv": body.replace("\n", "\r\n"), "bom.csv": csvtext.BOM + body, "names.csv": "a b,City,x,y\n" + body}
    for name, text in files.items():
        path = f"{folder}/{name}"
        with open(path, "w", encoding="utf-8", newline="") as out:
            out.write(text)
        want = tables.read_master_csv(spark, path)
        spark.conf.set("spark.sql.files.maxPartitionBytes", "100b")
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        try:
            verdict, got = file_checks.read_judged(spark, path)
            assert verdict["ok"] == (name != "names.csv") and got.columns == want.columns
            assert spark.read.text(path).rdd.getNumPartitions() > 30
            assert_same_rows(rows_of(got), rows_of(want))
            assert "FileScan csv" not in got._jdf.queryExecution().executedPlan().toString()
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
            spark.conf.unset("spark.sql.files.openCostInBytes")
