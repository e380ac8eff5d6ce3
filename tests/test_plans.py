"""Plan checks: batch jobs stay in the JVM, scans read only the columns they
need, and lookups are broadcast."""

import contextlib
import io

import pytest

from staylake import jobs
from staylake.plans import clean, star

BATCH_JOBS = [
    "fact_listing", "mart_listing_neighbourhood", "mart_property_type", "mart_host_neighbourhood", "revenue_gap",
    "best_listing_type", "host_concentration", "deduplicate_scrapes", "listing_column_profile",
    "ingest_listing_extracts", "price_outlier_flags", "occupancy_by_area_month",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_evaluation(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text, name


def test_scan_reads_only_needed_columns(spark, sf0001):
    text = plan_text(jobs.late_arrivals(spark, sf0001))
    schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "host_name" not in schema and "scraped_date" in schema and "loaded_at" in schema


def test_area_lookup_is_broadcast(spark, sf0001):
    text = plan_text(jobs.occupancy_by_area_month(spark, sf0001))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_key_filter_reaches_the_scan(spark, sf0001):
    from pyspark.sql import functions as F

    df = jobs._listings(spark, sf0001).where(F.col("listing_id") == 1)
    assert "PushedFilters: [IsNotNull(listing_id), EqualTo(listing_id,1)]" in plan_text(df)


WINDOWED_JOBS = [
    "mart_listing_neighbourhood", "mart_property_type", "listing_churn_monthly", "listing_lifetime",
    "price_change_events", "host_history_by_scrape_date", "listing_history_by_scrape_date", "superhost_transitions",
]


@pytest.mark.parametrize("name", WINDOWED_JOBS)
def test_windows_are_partitioned(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    assert "Window" in text and "SinglePartition" not in text, name


@pytest.mark.parametrize("name", ["price_change_events", "price_outlier_flags", "room_type_mix_by_area"])
def test_unread_columns_are_not_deduplicated(spark, sf0001, name):
    assert "review_scores_rating" not in plan_text(getattr(jobs, name)(spark, sf0001))


STORED_FACT_JOBS = [
    "trailing_revenue", "age_revenue_correlation", "census_age_correlation", "revenue_gap", "top_bottom_demographics",
    "best_listing_type", "mart_host_neighbourhood", "mart_host_home_lga", "mart_listing_neighbourhood", "mart_property_type",
]


@pytest.mark.parametrize("name", STORED_FACT_JOBS)
def test_stored_fact_is_read_by_column(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    scans = [line for line in text.splitlines() if "ReadSchema" in line and "estimated_revenue" in line]
    assert scans and not any("listing_sk" in line for line in scans), name


def test_new_extract_rows_are_parsed_once(spark, sf0001):
    assert "regexp_extract_all" not in plan_text(jobs._new_extract_rows(spark, sf0001))


def test_scrapes_are_sorted_once_after_the_shuffle(spark, sf0001):
    text = plan_text(clean.deduplicate_scrapes(jobs._listings(spark, sf0001)))
    tree = text.split("\n\n")[0].splitlines()
    exchange = next(i for i, line in enumerate(tree) if "Exchange" in line)
    assert not any("Aggregate" in line or "Sort" in line for line in tree[exchange:])


def test_runs_of_the_listing_history_share_one_shuffle(spark, sf0001):
    history = jobs._warehouse(spark, sf0001).history_listings
    history.collect()
    assert "ReusedExchange" in history._jdf.queryExecution().executedPlan().toString()


def test_fact_takes_reviews_stored_with_the_versions(spark, sf0001):
    w = jobs._warehouse(spark, sf0001)
    joined = star.fact_listing_wide(w.history_listings, w.dim_host, w.dim_lga, w.deduplicated)
    stored = star.fact_listing_wide(star.with_reviews(w.history_listings, w.deduplicated), w.dim_host, w.dim_lga)
    assert sorted(map(str, stored.collect())) == sorted(map(str, joined.collect())) != []


def test_versions_bring_the_latest_reviews_without_another_join(spark, sf0001):
    w = jobs._warehouse(spark, sf0001)
    joined = star.fact_listing_wide(w.history_listings, w.dim_host, w.dim_lga, w.deduplicated)
    brought = star.fact_listing_wide(w.listing_versions, w.dim_host, w.dim_lga)
    assert sorted(map(str, brought.collect())) == sorted(map(str, joined.collect())) != []
    fact = jobs._warehouse(spark, sf0001, checkpoint_layers=False).fact_wide
    # Two runs of listings and of hosts, then the host and the area of each listing.
    assert fact._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 4
