"""Streams that revise what they gave out before: sessions, and the fact of two streams."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starling.sources.tables import read_parquet_table, read_raw
from starling.streaming import review_fact, sessions
from tests.sqlcheck import assert_same_rows, duck


def with_events(root: str):
    con = duck(root)
    con.sql(f"CREATE VIEW events AS SELECT * FROM read_parquet('{root}/events.parquet')")
    return con


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_sessions_equal_sql(spark, which, request):
    root = request.getfixturevalue(which)
    assert_same_rows(sessions.stream_user_sessions(spark, root), with_events(root), sessions.STREAM_USER_SESSIONS_SQL)


def test_sessions_with_late_and_repeated_batches(spark, odd, tmp_path):
    events = read_parquet_table(spark, odd, "events")
    table = sessions.sessions_table(str(tmp_path / "s"))
    for number, part in enumerate((2, 0, 1)):
        batch = events.where(F.pmod(F.xxhash64("event_id", "ts"), F.lit(3)) == part)
        sessions.merge_events(table, batch, number)
        sessions.merge_events(table, batch, number)  # run again after a failure
    got = table.read(spark).where("events > 0").select(*sessions.SESSION)
    assert_same_rows(got, with_events(odd), sessions.STREAM_USER_SESSIONS_SQL)


def test_fact_equals_sql_when_logs_and_reviews_arrive_apart(spark, odd, tmp_path):
    """Half of the logs come long before their reviews, the other half after a restart."""
    halves = {name: [read_raw(spark, odd, name).where(F.pmod(F.xxhash64("id_review"), F.lit(4)).isin(part)) for part in ([0, 1], [2, 3])] for name in ("movie_review", "log_reviews")}
    rest = {name: read_raw(spark, odd, name).where("id_review IS NULL") for name in halves}
    logs, reviews = halves["log_reviews"], halves["movie_review"]
    empty = reviews[0].limit(0)
    for log_part, review_part in ((logs[0], empty), (logs[1], reviews[1]), (rest["log_reviews"], reviews[0].unionAll(rest["movie_review"]))):
        log_part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/log_reviews.parquet")
        review_part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/movie_review.parquet")
        got = review_fact.stream_review_fact(spark, str(tmp_path), f"{tmp_path}/out")
    assert_same_rows(got, duck(odd), review_fact.STREAM_REVIEW_FACT_SQL)
    location = review_fact.dimension(spark, f"{tmp_path}/out", "location")
    assert location.count() == location.select("name").distinct().count()
