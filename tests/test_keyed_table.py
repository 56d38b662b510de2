"""Keyed tables and the current review logs: any batches give the same table, and reads stay bounded."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starling.operators import keyed_table
from starling.sources.tables import read_parquet_table
from starling.streaming import current_logs
from tests.sqlcheck import assert_same_rows, duck, rows_of_spark


def with_arrivals(root: str):
    con = duck(root)
    con.sql(f"CREATE VIEW log_arrivals AS SELECT * FROM read_parquet('{root}/log_arrivals.parquet')")
    return con


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_current_logs_equal_sql(spark, which, request):
    root = request.getfixturevalue(which)
    assert_same_rows(current_logs.current_review_logs(spark, root), with_arrivals(root), current_logs.CURRENT_REVIEW_LOGS_SQL)


def test_batches_in_any_order_and_repeated(spark, odd, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "FOLD", 3)
    arrivals = read_parquet_table(spark, odd, "log_arrivals")
    table = current_logs.current_logs_table(str(tmp_path / "t"))
    order = [0, 1, 2, 3, 4, 2, 0]
    random.Random(1).shuffle(order)
    for part in order:
        current_logs.merge_arrivals(table, arrivals.where(F.pmod(F.xxhash64("arrival_no"), F.lit(5)) == part))
        assert len(table.parts(spark)[1]) < 3
    assert_same_rows(table.read(spark), with_arrivals(odd), current_logs.CURRENT_REVIEW_LOGS_SQL)


def test_a_second_run_takes_up_only_new_arrivals(spark, odd, tmp_path):
    arrivals = read_parquet_table(spark, odd, "log_arrivals")
    half = F.col("arrival_no") % 2 == 0
    folder = f"{tmp_path}/log_arrivals.parquet"
    arrivals.where(half).write.parquet(folder)
    current_logs.current_review_logs(spark, str(tmp_path), f"{tmp_path}/out")
    arrivals.where(~half).write.mode("append").parquet(folder)
    got = current_logs.current_review_logs(spark, str(tmp_path), f"{tmp_path}/out")
    assert_same_rows(got, with_arrivals(odd), current_logs.CURRENT_REVIEW_LOGS_SQL)


def test_null_keys_and_an_empty_table(spark, tmp_path):
    rows = spark.createDataFrame([(None, 1, "a"), (None, 3, "b"), (7, 2, None), (7, 1, "c")], "k long, n long, v string")
    table = keyed_table.KeyedTable(str(tmp_path / "t"), rows.schema, ("k",), "n")
    assert table.read(spark).collect() == []
    table.merge(rows)
    table.merge(rows.where("n = 1"))
    assert Counter(rows_of_spark(table.read(spark))) == Counter([(None, 3, "b"), (7, 2, None)])


def test_a_batch_with_one_row_per_key_is_written_as_it_is(spark, tmp_path):
    columns = "k long, n long, v string"
    rows = spark.createDataFrame([(None, 1, "a"), (7, 1, "b"), (8, 1, None)], columns)
    table = keyed_table.KeyedTable(str(tmp_path / "t"), rows.schema, ("k",), "n")
    table.merge(rows, one_per_key=True)
    table.merge(spark.createDataFrame([(None, 2, None), (7, 0, "c")], columns), one_per_key=True)
    assert Counter(rows_of_spark(table.read(spark))) == Counter([(None, 2, None), (7, 1, "b"), (8, 1, None)])
