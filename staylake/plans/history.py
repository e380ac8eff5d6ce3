"""History of hosts, listings, areas and suburbs.

Two ways of dating versions are offered: by warehouse run (type-2 history with
``updated_at``/``valid_from``/``valid_to`` timestamps, the way the warehouse
records what it knew at each run) and by the data's own scrape dates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.scalar import month_bucket, surrogate_key
from staylake.operators.rows import fill_blank, fill_null, latest_per_key
from staylake.operators.scd2 import merge_versions, replay_runs, versions_by_date
from staylake.plans.clean import (
    CLEAN_LISTING_COLUMNS,
    HOST_ATTRIBUTES,
    HOST_BLANK_DEFAULTS,
    LISTING_KEY,
    clean_hosts,
    latest_scrapes,
)
from staylake.sources.schemas import REVIEW_MEASURES

HOST_TRACKED = HOST_ATTRIBUTES
LISTING_TRACKED = CLEAN_LISTING_COLUMNS


def rows_seen_by_runs(raw: DataFrame, run_times: Sequence[str]) -> list[tuple[str, DataFrame]]:
    """Pair each run time with the raw rows that run sees: rows loaded before
    it, and for the last (current) run every row."""
    runs = []
    for i, ts in enumerate(run_times):
        if i == len(run_times) - 1:
            runs.append((ts, raw))
        else:
            runs.append((ts, raw.where(F.col("loaded_at") < F.lit(ts).cast("timestamp_ntz"))))
    return runs


def host_batch(raw: DataFrame) -> DataFrame:
    return clean_hosts(raw)


def listing_batch(raw: DataFrame, deduplicated: bool = False) -> DataFrame:
    """The listing batch of a run: one latest version per key in the cleaned
    listing columns, led by its surrogate key."""
    rows = raw if deduplicated else latest_scrapes(raw, CLEAN_LISTING_COLUMNS[-1])
    return rows.select(surrogate_key("listing_id", "scraped_date").alias("surrogate_key"), *CLEAN_LISTING_COLUMNS)


def reviewed_listing_batch(deduplicated: DataFrame) -> DataFrame:
    """``listing_batch`` with the review measures of each scrape, missing ones read as 0."""
    rows = fill_null(deduplicated, {m: 0 for m in REVIEW_MEASURES})
    return rows.select(surrogate_key("listing_id", "scraped_date").alias("surrogate_key"), *CLEAN_LISTING_COLUMNS,
                       *REVIEW_MEASURES)


def lga_batch(clean_lga: DataFrame) -> DataFrame:
    return clean_lga.select("lga_code", "lga_name")


def suburb_batch(clean_suburbs: DataFrame) -> DataFrame:
    rows = clean_suburbs.select("lga_name", "suburb_name").distinct()
    return rows.select(surrogate_key("lga_name", "suburb_name").alias("surrogate_key"), "lga_name", "suburb_name")


def history_hosts(runs: Sequence[tuple[str, DataFrame]], history: DataFrame | None = None, store=None) -> DataFrame:
    """Host history over runs of (run time, raw rows seen)."""
    batches = [(ts, host_batch(rows)) for ts, rows in runs]
    return replay_runs(batches, ["host_id"], HOST_TRACKED, "host_id", history, store, unique=True)


def history_listings(runs: Sequence[tuple[str, DataFrame]], history: DataFrame | None = None, store=None) -> DataFrame:
    """Listing scrape history; a restated scrape closes the earlier version.

    Versions are matched on (listing_id, scraped_date), the natural parts of
    the surrogate key, so the batch keeps the partitioning its de-duplication
    gave it.
    """
    batches = [(ts, listing_batch(rows)) for ts, rows in runs]
    return replay_runs(batches, LISTING_KEY, LISTING_TRACKED, "surrogate_key", history, store, unique=True)


def history_lga(runs: Sequence[tuple[str, DataFrame]], history: DataFrame | None = None, store=None) -> DataFrame:
    batches = [(ts, lga_batch(rows)) for ts, rows in runs]
    return replay_runs(batches, ["lga_code"], ["lga_name"], "lga_code", history, store)


def history_suburbs(runs: Sequence[tuple[str, DataFrame]], history: DataFrame | None = None, store=None) -> DataFrame:
    batches = [(ts, suburb_batch(rows)) for ts, rows in runs]
    return replay_runs(batches, ["surrogate_key"], ["suburb_name"], "surrogate_key", history, store)


def backfill_host_history(raw: DataFrame, run_times: Sequence[str], store=None) -> DataFrame:
    """Host history rebuilt by replaying monthly runs in order; run k sees the
    rows scraped before its time."""
    rows = raw.where(F.col("host_id").isNotNull() & F.col("scraped_date").isNotNull())
    history = None
    for ts in run_times:
        batch = host_batch(rows.where(F.col("scraped_date") < F.lit(ts).cast("timestamp_ntz").cast("date")))
        history = merge_versions(history, batch, ["host_id"], HOST_TRACKED, "host_id", ts)
        if store is not None:
            history = store(ts, history)
    return history


def host_history_by_scrape_date(raw: DataFrame) -> DataFrame:
    """Host versions dated by the scrape dates at which attributes changed."""
    rows = raw.where(F.col("host_id").isNotNull() & F.col("scraped_date").isNotNull())
    daily = latest_per_key(
        rows.select("host_id", "scraped_date", "loaded_at", *HOST_ATTRIBUTES),
        ["host_id", "scraped_date"],
        order=["loaded_at", *HOST_ATTRIBUTES],
    )
    states = fill_blank(daily, HOST_BLANK_DEFAULTS)
    out = versions_by_date(states, ["host_id"], "scraped_date", HOST_ATTRIBUTES)
    return out.select("host_id", *HOST_ATTRIBUTES, "valid_from", "valid_to")


LISTING_DATED_TRACKED = [
    "host_id", "listing_neighbourhood", "property_type", "room_type", "accommodates", "price", "has_availability",
]


def listing_history_by_scrape_date(deduplicated: DataFrame) -> DataFrame:
    """Listing versions dated by scrape date: one per run of unchanged attributes."""
    states = deduplicated.select("listing_id", "scraped_date", *LISTING_DATED_TRACKED)
    return versions_by_date(states, ["listing_id"], "scraped_date", LISTING_DATED_TRACKED, count_as="scrapes")


def superhost_transitions(raw: DataFrame) -> DataFrame:
    """Months in which a host gained or lost superhost status.

    A host's status in a month is taken from its latest row that month; each
    month is compared with the host's previous month that had a status.
    """
    rows = raw.where(
        F.col("host_id").isNotNull() & F.col("scraped_date").isNotNull() & F.col("host_is_superhost").isNotNull()
    ).select("host_id", month_bucket("scraped_date").alias("month"), "scraped_date", "loaded_at", "host_is_superhost")
    monthly = rows.groupBy("host_id", "month").agg(
        F.max(F.struct("scraped_date", "loaded_at", "host_is_superhost")).alias("_s")
    ).select("host_id", "month", F.col("_s.host_is_superhost").alias("status"))
    from pyspark.sql import Window

    w = Window.partitionBy("host_id").orderBy("month")
    marked = monthly.select(
        "host_id", "month", "status",
        F.lag("month").over(w).alias("previous_month"),
        F.lag("status").over(w).alias("previous_status"),
    )
    return marked.where(F.col("previous_status").isNotNull() & (F.col("status") != F.col("previous_status"))).select(
        "host_id", "month", "previous_month", F.col("status").alias("gained"))


def monthly_run_times(raw: DataFrame) -> list[str]:
    """Run times of a month-by-month replay: the first day of the month after
    each month that has rows. The list holds one entry per month, so it is
    small enough to bring to the driver."""
    months = (
        raw.where(F.col("host_id").isNotNull() & F.col("scraped_date").isNotNull())
        .select(month_bucket("scraped_date").alias("m")).distinct().orderBy("m").collect()
    )
    out = []
    for r in months:
        m = r["m"]
        y, mo = (m.year + 1, 1) if m.month == 12 else (m.year, m.month + 1)
        out.append(f"{y:04d}-{mo:02d}-01 00:00:00")
    return out
