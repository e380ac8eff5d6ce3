"""The declared check suite (passing on clean tables, failing on planted
faults), sketch-based estimates against exact answers, connected host groups
against a plain-Python union-find, and incremental jobs against full recomputes."""

import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from staylake import jobs
from staylake.plans import checks, clean, insights
from staylake.plans.warehouse import Sources


def test_check_suite_passes_and_reports_every_check(spark, sf0001):
    out = {r.check_name: r.failures for r in jobs.check_suite(spark, sf0001).collect()}
    assert len(out) == 34
    assert all(v == 0 for v in out.values()), {k: v for k, v in out.items() if v}


def test_checks_fail_on_planted_faults(spark):
    fact = spark.createDataFrame([("a", 1), ("a", 0), (None, 2), (None, 1)], "listing_sk string, active_listing int")
    tables = {"fact_listing": fact}
    suite = [checks.Check("not_null", "fact_listing", "listing_sk"),
             checks.Check("unique", "fact_listing", "listing_sk"),
             checks.Check("accepted_values", "fact_listing", "active_listing", (0, 1))]
    out = {r.check_name: r.failures for r in checks.run_checks(tables, suite).collect()}
    assert out == {"not_null:fact_listing.listing_sk": 2, "unique:fact_listing.listing_sk": 1,
                   "accepted_values:fact_listing.active_listing": 1}


def test_checks_of_a_table_share_its_scans(spark):
    rows = [("a", 1, None, True), ("a", 1, 5, None), ("b", None, None, None), (None, 7, 5, True), (None, 7, 6, True), ("c", 9, 6, None)]
    schema = "sk string, active int, host int, closed boolean"
    suite = [checks.Check("not_null", "fact", c) for c in ("sk", "active", "host")] + [
        checks.Check("unique", "fact", "sk"), checks.Check("accepted_values", "fact", "active", (0, 1)),
        checks.Check("not_null", "dim", "sk"), checks.Check("not_null", "dim", "host"), checks.Check("unique", "dim", "sk"),
        checks.Check("not_null", "history", "host"), checks.Check("unique", "history", "host", where=F.col("closed").isNull()),
        checks.Check("not_null", "plain", "host")]
    expected = {
        "not_null:fact.sk": 2, "not_null:fact.active": 1, "not_null:fact.host": 2, "unique:fact.sk": 1,
        "accepted_values:fact.active": 2, "not_null:dim.sk": 2, "not_null:dim.host": 2, "unique:dim.sk": 1,
        "not_null:history.host": 2, "unique:history.host": 0, "not_null:plain.host": 2}
    for data, failures in ((rows, expected), ([], dict.fromkeys(expected, 0))):
        table = spark.createDataFrame(data, schema)
        out = checks.run_checks(dict.fromkeys(("fact", "dim", "history", "plain"), table), suite)
        assert {r.check_name: r.failures for r in out.collect()} == failures
        # Two passes over fact and history, one over dim and plain.
        assert out._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 6


def test_repeated_nulls_pass_unique_and_accepted_values(spark):
    df = spark.createDataFrame([(None,), (None,)], "x int")
    assert checks.check_unique(df, "x").count() == 0
    assert checks.check_accepted_values(df, "x", (0, 1)).count() == 0


def test_distinct_host_estimates_within_five_percent(spark, sf001):
    est = jobs.approx_distinct_hosts_by_area_month(spark, sf001)
    raw = jobs._listings(spark, sf001).where("host_id IS NOT NULL")
    exact = raw.groupBy("listing_neighbourhood", F.trunc("scraped_date", "month").alias("month")).agg(
        F.count_distinct("host_id").alias("exact"), F.count(F.lit(1)).alias("n"))
    joined = est.join(exact, [est.listing_neighbourhood.eqNullSafe(exact.listing_neighbourhood),
                              est.month.eqNullSafe(exact.month)])
    assert joined.count() == exact.count() == est.count()
    assert joined.where(F.abs(F.col("hosts_estimate") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0
    assert joined.where(F.col("rows") != F.col("n")).count() == 0


def test_price_quantile_estimates_within_rank_error(spark, sf001):
    est = {r.lga_code: r for r in jobs.approx_price_quantiles(spark, sf001).collect()}
    src = Sources.read(spark, sf001)
    base = insights.with_area(insights.scrape_base(clean.deduplicate_scrapes(src.listings, None)), src.area_codes)
    prices = {}
    for r in base.where("active AND price IS NOT NULL").select("lga_code", "price").collect():
        prices.setdefault(r.lga_code, []).append(r.price)
    assert set(prices) == set(est)
    for code, values in prices.items():
        values.sort()
        n = len(values)
        slack = max(1, int(0.01 * n))
        for p, got in ((0.5, est[code].p50_estimate), (0.9, est[code].p90_estimate)):
            target = max(1, min(n, math.ceil(p * n)))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(rk - target) for rk in ranks) <= slack, (code, p)
        assert est[code].n == n


def test_host_groups_match_union_find(spark, sf0001):
    rows = pq.read_table(os.path.join(sf0001, "listing_scrapes.parquet"), columns=["host_id", "listing_id"]).to_pylist()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for r in rows:
        h, li = r["host_id"], r["listing_id"]
        if h is None:
            continue
        parent.setdefault(h, h)
        if li is not None:
            if li in owner:
                a, b = find(owner[li]), find(h)
                parent[max(a, b)] = min(a, b)
            else:
                owner[li] = h
    got = {r.host_id: r.group_id for r in jobs.host_operator_groups(spark, sf0001).collect()}
    assert got == {h: find(h) for h in parent}
