"""Type-2 history: the run-by-run scenario, laws over real tables, and
history dated by scrape date."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from staylake import jobs
from staylake.operators.scd2 import merge_versions, replay_runs
from staylake.plans import clean

T = ["2021-01-01 00:00:00", "2021-02-01 00:00:00", "2021-03-01 00:00:00", "2021-04-01 00:00:00"]


def batch(spark, rows):
    return spark.createDataFrame(rows, "k bigint, v string")


def apply(history, b, ts):
    return merge_versions(history, b, ["k"], ["v"], "k", ts).cache()


def test_scenario(spark):
    h = apply(None, batch(spark, [(1, "a"), (2, None), (3, "c")]), T[0])
    assert h.count() == 3 and h.where("valid_to is null").count() == 3

    b2 = batch(spark, [(1, "b"), (2, None), (4, "d")])
    h = apply(h, b2, T[1])
    assert h.count() == 5 and h.where("valid_to is null").count() == 4
    assert h.where("k = 3 and valid_to is null").count() == 1
    assert h.where("k = 1").count() == 2

    before = sorted(map(tuple, h.collect()), key=str)
    h = apply(h, b2, T[2])
    assert sorted(map(tuple, h.collect()), key=str) == before

    h = apply(h, batch(spark, [(1, "a"), (2, "x"), (4, None)]), T[3])
    assert h.count() == 8 and h.where("valid_to is null").count() == 4
    assert h.where("k = 1").select("scd_id").distinct().count() == 3

    twice = batch(spark, [(1, "a"), (1, "z")])
    with pytest.raises(ValueError):
        replay_runs([(T[3], twice)], ["k"], ["v"], "k", h)


def test_closed_versions_end_when_the_next_opens(spark):
    h = apply(None, batch(spark, [(1, "a")]), T[0])
    h = apply(h, batch(spark, [(1, "b")]), T[1])
    rows = {r["v"]: r for r in h.collect()}
    assert rows["a"]["valid_to"] == rows["b"]["valid_from"] == dt.datetime(2021, 2, 1)


def test_host_history_laws(spark, sf0001):
    h = jobs.history_hosts(spark, sf0001)
    assert h.where("valid_to is null").groupBy("host_id").count().where("count > 1").count() == 0
    overlapping = h.alias("a").join(h.alias("b"), "host_id").where(
        (F.col("a.valid_from") < F.col("b.valid_from"))
        & (F.col("a.valid_to").isNull() | (F.col("a.valid_to") > F.col("b.valid_from"))))
    assert overlapping.count() == 0


def test_backfill_open_versions_equal_current_hosts(spark, sf0001):
    h = jobs.history_hosts_backfill(spark, sf0001)
    assert h.where("valid_to is null").groupBy("host_id").count().where("count > 1").count() == 0
    opened = h.where("valid_to is null").select(*clean.HOST_COLUMNS)
    raw = jobs._listings(spark, sf0001)
    current = clean.clean_hosts(raw.where("scraped_date is not null"))
    assert opened.exceptAll(current).count() == 0 and current.exceptAll(opened).count() == 0


def test_dated_host_versions_tile_and_differ(spark, sf0001):
    v = jobs.host_history_by_scrape_date(spark, sf0001).cache()
    assert v.groupBy("host_id").agg(F.sum(F.col("valid_to").isNull().cast("int")).alias("n")).where("n != 1").count() == 0
    nxt = v.alias("a").join(v.alias("b"), (F.col("a.host_id") == F.col("b.host_id"))
                            & (F.col("a.valid_to") == F.col("b.valid_from")))
    same = nxt.where(
        F.col("a.host_name").eqNullSafe(F.col("b.host_name"))
        & F.col("a.host_neighbourhood").eqNullSafe(F.col("b.host_neighbourhood"))
        & F.col("a.host_since").eqNullSafe(F.col("b.host_since"))
        & F.col("a.host_is_superhost").eqNullSafe(F.col("b.host_is_superhost")))
    assert same.count() == 0
    assert nxt.count() == v.where("valid_to is not null").count()


def test_listing_versions_cover_every_scrape(spark, sf0001):
    v = jobs.listing_history_by_scrape_date(spark, sf0001)
    dedup = clean.deduplicate_scrapes(jobs._listings(spark, sf0001), None)
    assert v.agg(F.sum("scrapes")).first()[0] == dedup.count()


def test_columns_without_history_follow_the_latest_batch(spark):
    def batch(*rows):
        return spark.createDataFrame(rows, "k long, v string, n int")

    def merge(history, rows, ts):
        return merge_versions(history, rows, ["k"], ["v"], "k", ts, latest=["n"])

    first = merge(None, batch((1, "a", 1), (2, "a", 1), (3, "a", 1)), "2021-01-01 00:00:00")
    second = merge(first, batch((1, "a", 2), (2, "b", 2), (4, "a", 2)), "2021-02-01 00:00:00")
    found = {(r.k, r.v, r.valid_from.month, r.n) for r in second.where("valid_to is null").collect()}
    assert found == {(1, "a", 1, 2), (2, "b", 2, 2), (3, "a", 1, None), (4, "a", 2, 2)}
    assert [(r.k, r.v) for r in second.where("valid_to is not null").collect()] == [(2, "a")]
