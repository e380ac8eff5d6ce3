"""The stored warehouse over several refreshes and sessions."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from staylake import jobs
from staylake.plans import refresh, star
from staylake.plans.warehouse import CURRENT_RUN, FIRST_RUN, NEXT_RUN, Sources
from staylake.sources.tables import new_run_dir

GOLD = ["history_hosts", "history_listings", "history_lga", "history_suburbs", "dim_host", "dim_listing", "dim_lga",
        "dim_suburb", "fact_listing", "census_demographics", "census_economics"]


def content(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def loaded(spark, sf0001):
    """A warehouse refreshed twice, the first time over the rows loaded by then."""
    folder = new_run_dir(spark, "test_stored_warehouse")
    src = Sources.read(spark, sf0001)
    early = src.listings.where(F.col("loaded_at") < F.lit(FIRST_RUN).cast("timestamp_ntz"))
    refresh.refresh_warehouse(replace(src, listings=early), refresh.StoredWarehouse(spark.newSession(), folder), FIRST_RUN)
    refresh.refresh_warehouse(src, refresh.StoredWarehouse(spark.newSession(), folder), CURRENT_RUN)
    return folder


def test_history_goes_on_in_another_session(spark, sf0001, loaded):
    state = refresh.StoredWarehouse(spark, loaded).snapshot()
    assert content(state.read("history_listings")) == content(jobs.history_listings(spark, sf0001))
    versions = state.read("history_hosts")
    assert versions.where("valid_to is not null").count() > 0
    counts = {(str(r.run_ts), r.table_name): r for r in refresh.StoredWarehouse(spark, loaded).refreshes().collect()}
    assert len(counts) == 2 * 18
    assert counts[CURRENT_RUN, "dim_host"].row_count == versions.count()
    assert counts[CURRENT_RUN, "dim_host"].open_versions == versions.where("valid_to is null").count()
    assert counts[CURRENT_RUN, "fact_listing"].open_versions is None


def test_mart_views_outlast_the_session_and_equal_fresh_marts(spark, loaded):
    state = refresh.StoredWarehouse(spark, loaded).snapshot()
    refresh.StoredWarehouse(spark.newSession(), loaded).publish_marts()
    fact = star.enrich_fact(*[state.read(t) for t in ("fact_listing", "dim_listing", "dim_host", "dim_lga")])
    for name, mart in refresh.MARTS.items():
        assert content(spark.newSession().table(name)) == content(mart(fact)), name


def test_a_stopped_refresh_leaves_the_state_before_it(spark, sf0001, loaded, monkeypatch):
    warehouse = refresh.StoredWarehouse(spark, loaded)
    before = warehouse.snapshot()
    src = Sources.read(spark, sf0001)

    def stopped(fact):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setitem(refresh.MARTS, "mart_property_type", stopped)
        with pytest.raises(RuntimeError):
            refresh.refresh_warehouse(replace(src, listings=src.listings.limit(10)), warehouse, NEXT_RUN)
    assert warehouse.snapshot() == before

    # Restarted, and on unchanged input: no history and no gold table changes.
    after = refresh.refresh_warehouse(src, warehouse, NEXT_RUN)
    for table in GOLD:
        assert content(after[table]) == content(before.read(table)), table
    # Once more at the same run time: the refresh is replaced, not counted twice.
    again = refresh.refresh_warehouse(src, warehouse, NEXT_RUN)
    assert content(again["dim_host"]) == content(after["dim_host"])
    assert warehouse.refreshes().count() == 3 * 18
    with pytest.raises(ValueError):
        refresh.refresh_warehouse(src, warehouse, FIRST_RUN)


def test_three_refreshes_take_up_new_extracts(spark, sf0001):
    counts = {(str(r.run_ts), r.table_name): (r.row_count, r.open_versions)
              for r in jobs.continue_warehouse(spark, sf0001).collect()}
    assert {run for run, _ in counts} == {FIRST_RUN, CURRENT_RUN, NEXT_RUN}
    runs = [counts[run, "history_listings"] for run in (FIRST_RUN, CURRENT_RUN, NEXT_RUN)]
    assert runs[0][0] < runs[1][0] < runs[2][0] and runs[0][1] < runs[1][1] < runs[2][1]


def test_rows_are_counted_as_they_are_written(spark):
    folder = new_run_dir(spark, "test_counts")
    versions = spark.range(0, 1000, 1, 7).selectExpr("id", "CASE WHEN id % 4 = 0 THEN TIMESTAMP_NTZ'2021-10-01' END AS valid_to")
    tables = {"versions": versions, "plain": versions.select("id").orderBy("id"), "none": versions.where("id < 0"), "nowhere": spark.range(0),
              "once_per_key": versions.groupBy(F.expr("id % 10 AS id")).count(), "never": versions.where("false")}
    written = {name: refresh.write_counted(df, f"{folder}/{name}") for name, df in tables.items()}
    # Nothing is left to read when the counts are put together.
    plan = refresh.table_counts(spark, written)._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" not in plan
    assert {tuple(r) for r in refresh.table_counts(spark, written).collect()} == {
        ("versions", 1000, 750), ("plain", 1000, None), ("none", 0, 0), ("nowhere", 0, None), ("once_per_key", 10, None),
        ("never", 0, 0)}
