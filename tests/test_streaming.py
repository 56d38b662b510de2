"""Stream jobs: files arriving over time, stops, restarts and a replayed micro-batch.

The test cuts an export into several files in table order, lets them arrive in
two waves with a restart in between, replays the last micro-batch by removing
its commit marker, and checks that the streamed result equals the batch job.
"""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starling import schemas
from starling.plans import staging, star
from starling.functions.dates import read_iso_day
from starling.sources.tables import read_raw
from starling.streaming import staging_streams as ss
from tests.conftest import data_root
from tests.sqlcheck import rows_of_spark

PIECES = 6


def _write_pieces(spark, root, name, landing):
    """Cut the export into PIECES files, in table order; returns their paths (made up for the test)."""
    raw = read_raw(spark, root, name).withColumn("_pos", F.monotonically_increasing_id())
    rows = raw.orderBy("_pos").drop("_pos").collect()
    step = -(-len(rows) // PIECES)
    paths = []
    for i in range(PIECES):
        part = rows[i * step:(i + 1) * step]
        df = spark.createDataFrame(part, schemas.RAW_SCHEMAS[name])
        path = f"{landing}/staging-piece-{i}"
        df.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _arrive(paths, landing_in, upto):
    for p in paths[:upto]:
        target = f"{landing_in}/{os.path.basename(p)}.parquet"
        if not os.path.exists(target):
            src = [f for f in os.listdir(p) if f.endswith(".parquet")][0]
            os.link(f"{p}/{src}", target)


def _run_with_restarts(spark, start, root, name):
    work = tempfile.mkdtemp(prefix="stream-test-")
    pieces = _write_pieces(spark, root, name, f"{work}/pieces")
    landing = f"{work}/landing"
    os.makedirs(landing)
    out, ck = f"{work}/out", f"{work}/ck"
    _arrive(pieces, landing, 3)
    start(spark, landing, out, ck, max_files_per_trigger=1).awaitTermination()
    # Replay: forget the last commit, as if the job died after writing its output.
    commits = sorted(int(c) for c in os.listdir(f"{ck}/commits") if c.isdigit())
    os.remove(f"{ck}/commits/{commits[-1]}")
    crc = f"{ck}/commits/.{commits[-1]}.crc"
    if os.path.exists(crc):
        os.remove(crc)
    _arrive(pieces, landing, PIECES)
    start(spark, landing, out, ck, max_files_per_trigger=2).awaitTermination()
    return out


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_log_stream_equals_batch_after_restart(spark, which):
    sf001 = str(data_root() / which)
    out = _run_with_restarts(spark, ss.start_log_staging, sf001, "log_reviews")
    got = Counter(rows_of_spark(ss.staged_output(spark, out, schemas.STAGED_LOGS)))
    want = Counter(rows_of_spark(staging.parse_logs(spark, sf001)))
    assert got == want
    rej = Counter(rows_of_spark(ss.staged_output(spark, out, schemas.LOG_REJECTS, "rejects")))
    assert rej == Counter(rows_of_spark(staging.log_rejects(spark, sf001)))


def test_review_stream_equals_batch_after_restart(spark, sf001):
    out = _run_with_restarts(spark, ss.start_review_staging, sf001, "movie_review")
    got = Counter(rows_of_spark(ss.staged_output(spark, out, schemas.STAGED_REVIEWS)))
    assert got == Counter(rows_of_spark(staging.classify_reviews(spark, sf001)))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_purchase_stream_equals_batch_after_restart(spark, which):
    sf001 = str(data_root() / which)
    out = _run_with_restarts(spark, ss.start_purchase_loading, sf001, "user_purchase")
    got = Counter(rows_of_spark(ss.staged_output(spark, out, schemas.PURCHASE)))
    assert got == Counter(rows_of_spark(staging.load_purchase_table(spark, sf001)))
    rej = Counter(rows_of_spark(ss.staged_output(spark, out, schemas.PURCHASE_REJECTS, "rejects")))
    assert rej == Counter(rows_of_spark(staging.purchase_rejects(spark, sf001)))


def test_daily_counts_survive_restart(spark, sf001):
    out = _run_with_restarts(spark, ss.start_daily_state_counts, sf001, "log_reviews")
    got = Counter(rows_of_spark(ss.current_daily_counts(spark, out)))
    logs = star.log_side(staging.parse_logs(spark, sf001))
    want = (logs.select(read_iso_day(F.col("date")).alias("day"), "location")
            .where(F.col("day").isNotNull() & F.col("location").isNotNull())
            .groupBy("day", "location").count())
    assert got == Counter(rows_of_spark(want))
