"""Runnable jobs: each takes a SparkSession and the folder holding the raw
tables (``listing_scrapes``, ``listing_extract_records``, ``area_codes``,
``census_g01_area``, ``census_g02_area``, ``suburb_area_map`` as Parquet) and
returns its result as a DataFrame.

Jobs that keep state between runs (history, refresh, incremental loads and
streams) write under the session's shared checkpoint folder
(``spark.checkpoint.dir``), each run in a fresh directory.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.operators import graph
from staylake.plans import (analyses, audit, checks, clean, history, incremental, insights, market, marts, pricing, quality,
                            refresh, star, withdrawal)
from staylake.plans.warehouse import CURRENT_RUN, FIRST_RUN, NEXT_RUN, Sources, Warehouse
from staylake.sources import extracts, layout, lookups
from staylake.sources.schemas import LISTING_SCRAPES
from staylake.sources.tables import GenerationStore, ensure_checkpoint_dir, new_run_dir, read_table, write_parquet
from staylake.streaming import listings as streams


def _listings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listing_scrapes", LISTING_SCRAPES)


def _warehouse(spark: SparkSession, root: str, **kw) -> Warehouse:
    kw.setdefault("checkpoint_layers", True)
    return Warehouse(Sources.read(spark, root), **kw)


# cleaned layer

def clean_listings(spark: SparkSession, root: str) -> DataFrame:
    """Raw listing rows projected to the tracked listing columns."""
    return clean.clean_listings(_listings(spark, root))


def clean_hosts(spark: SparkSession, root: str) -> DataFrame:
    """One current row per host from its most recent scrape."""
    return clean.clean_hosts(_listings(spark, root))


def clean_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Review counts and scores per raw row, missing measures as 0."""
    return clean.clean_reviews(_listings(spark, root))


def clean_census_economics(spark: SparkSession, root: str) -> DataFrame:
    """Census economics with an integer area code."""
    return _warehouse(spark, root).clean_census_economics


def clean_lga(spark: SparkSession, root: str) -> DataFrame:
    """The area lookup, passed through."""
    return _warehouse(spark, root).clean_lga


def clean_suburbs(spark: SparkSession, root: str) -> DataFrame:
    """The suburb map, title-cased."""
    return _warehouse(spark, root).clean_suburbs


def deduplicate_scrapes(spark: SparkSession, root: str) -> DataFrame:
    """One latest version per listing and scrape date, written as the
    de-duplicated listing table."""
    out = clean.deduplicate_scrapes(_listings(spark, root))
    path = new_run_dir(spark, "deduplicated_listings")
    out.write.parquet(path)
    return spark.read.parquet(path)


# history

def _stored_warehouse(spark: SparkSession, root: str, job: str) -> Warehouse:
    return _warehouse(spark, root, store_root=new_run_dir(spark, job))


def history_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 host history after the two warehouse runs, each run stored and
    read back by the next."""
    return _stored_warehouse(spark, root, "history_hosts").history_hosts


def history_listings(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 listing scrape history after the two warehouse runs."""
    return _stored_warehouse(spark, root, "history_listings").history_listings


def history_lga(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of area names, loaded at the current run."""
    return _stored_warehouse(spark, root, "history_lga").history_lga


def history_suburbs(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of the title-cased suburb map, loaded at the current run."""
    return _stored_warehouse(spark, root, "history_suburbs").history_suburbs


def history_hosts_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Host history replayed month by month, each run reading the stored
    history of the one before."""
    raw = _listings(spark, root)
    run_times = history.monthly_run_times(raw)
    from staylake.sources.tables import GenerationStore

    gens = GenerationStore(spark, new_run_dir(spark, "history_hosts_backfill"))
    return history.backfill_host_history(raw, run_times, store=lambda ts, df: gens.write(df))


def host_history_by_scrape_date(spark: SparkSession, root: str) -> DataFrame:
    """Host versions dated by the scrape dates where attributes changed."""
    return history.host_history_by_scrape_date(_listings(spark, root))


def listing_history_by_scrape_date(spark: SparkSession, root: str) -> DataFrame:
    """Listing versions dated by scrape date."""
    return history.listing_history_by_scrape_date(clean.deduplicate_scrapes(_listings(spark, root), None))


def superhost_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Months in which hosts gained or lost superhost status."""
    return history.superhost_transitions(_listings(spark, root))


# star schema

def dim_host(spark: SparkSession, root: str) -> DataFrame:
    """Host dimension: every host version with its surrogate key."""
    return _warehouse(spark, root).dim_host


def dim_listing(spark: SparkSession, root: str) -> DataFrame:
    """Listing dimension: every listing scrape version with its surrogate key."""
    return _warehouse(spark, root).dim_listing


def dim_lga(spark: SparkSession, root: str) -> DataFrame:
    """Area dimension."""
    return _warehouse(spark, root).dim_lga


def dim_suburb(spark: SparkSession, root: str) -> DataFrame:
    """Suburb dimension."""
    return _warehouse(spark, root).dim_suburb


def fact_listing(spark: SparkSession, root: str) -> DataFrame:
    """Listing fact over current listing versions, written after the dimensions it reads."""
    w, run = _warehouse(spark, root), new_run_dir(spark, "fact_listing")

    def stored(name: str, df: DataFrame) -> DataFrame:
        write_parquet(df, f"{run}/{name}")
        return spark.read.parquet(f"{run}/{name}")

    # Versions are stored with their reviews, so that scrapes are de-duplicated once. Digests
    # that neither the dimension nor the fact reads are left out.
    listings = stored("listing_versions", w.listing_versions.drop("surrogate_key", "scd_id"))
    stored("dim_listing", star.dim_listing(listings))
    hosts, areas = stored("dim_host", w.dim_host), stored("dim_lga", w.dim_lga)
    return stored("fact_listing", star.fact_listing(star.fact_listing_wide(listings, hosts, areas)))


def census_economics(spark: SparkSession, root: str) -> DataFrame:
    """Census economics keyed by area surrogate key."""
    return _warehouse(spark, root).census_economics


def fact_point_in_time(spark: SparkSession, root: str) -> DataFrame:
    """Listing scrapes with the host attributes valid on the scrape date."""
    src = Sources.read(spark, root)
    dedup = clean.deduplicate_scrapes(src.listings, None)
    return star.fact_point_in_time(dedup, history.host_history_by_scrape_date(src.listings), src.area_codes)


# marts

def mart_listing_neighbourhood(spark: SparkSession, root: str) -> DataFrame:
    """Monthly performance per listing neighbourhood."""
    return marts.mart_listing_neighbourhood(_warehouse(spark, root).fact_wide)


def mart_property_type(spark: SparkSession, root: str) -> DataFrame:
    """Monthly performance per neighbourhood, property type, room type and capacity."""
    return marts.mart_property_type(_warehouse(spark, root).fact_wide)


def mart_host_neighbourhood(spark: SparkSession, root: str) -> DataFrame:
    """Monthly hosts and revenue per listing area code."""
    return marts.mart_host_neighbourhood(_warehouse(spark, root).fact_wide)


def mart_host_home_lga(spark: SparkSession, root: str) -> DataFrame:
    """Monthly hosts and revenue per area of the host's own suburb."""
    w = _warehouse(spark, root)
    return marts.mart_host_home_lga(w.fact_wide, w.clean_suburbs, w.dim_lga)


# analyses

def revenue_gap(spark: SparkSession, root: str) -> DataFrame:
    """Percentage gap in revenue per active listing-month between the top
    three and bottom three areas."""
    w = _warehouse(spark, root)
    return analyses.revenue_gap(w.fact_wide, w.census_demographics)


def top_bottom_demographics(spark: SparkSession, root: str) -> DataFrame:
    """Demographics of the top three and bottom three revenue areas."""
    w = _warehouse(spark, root)
    return analyses.top_bottom_demographics(w.fact_wide, w.census_demographics, w.clean_census_demographics,
                                            w.clean_census_economics)


def age_revenue_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of revenue per active listing-month with estimated age."""
    w = _warehouse(spark, root)
    return analyses.age_revenue_correlation(w.fact_wide, w.census_demographics)


def census_age_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of revenue per active listing-month with census median age."""
    w = _warehouse(spark, root)
    return analyses.census_age_correlation(w.fact_wide, w.census_economics)


def best_listing_type(spark: SparkSession, root: str) -> DataFrame:
    """Listing types with most stays in the five best-earning neighbourhoods."""
    return analyses.best_listing_type(_warehouse(spark, root).fact_wide)


def host_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Hosts labelled as concentrated in one area or spread over several."""
    return analyses.host_concentration(_warehouse(spark, root).dim_listing)


def multi_listing_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Concentration labels for hosts with several listings."""
    return analyses.multi_listing_concentration(_warehouse(spark, root).dim_listing)


def mortgage_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Mortgage coverage of single-area hosts in the area with most of them."""
    w = _warehouse(spark, root)
    return analyses.mortgage_coverage(w.fact_wide, w.dim_listing, w.dim_lga, w.census_economics)


def single_listing_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Areas ranked by mortgage coverage of one-listing hosts."""
    w = _warehouse(spark, root)
    return analyses.single_listing_coverage(w.fact_wide, w.dim_listing, w.dim_lga, w.census_economics)


def trailing_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Per-area revenue over the last twelve months present."""
    return analyses.trailing_revenue(_warehouse(spark, root).fact_wide)


# data quality

def not_null_failures(spark: SparkSession, root: str) -> DataFrame:
    """Raw listing rows without a listing_id."""
    return quality.not_null_failures(_listings(spark, root))


def unique_failures(spark: SparkSession, root: str) -> DataFrame:
    """Listing keys held by more than one raw row."""
    return quality.unique_failures(_listings(spark, root))


def accepted_values_failures(spark: SparkSession, root: str) -> DataFrame:
    """Room types outside the accepted list."""
    return quality.accepted_values_failures(_listings(spark, root))


def unmapped_neighbourhoods(spark: SparkSession, root: str) -> DataFrame:
    """Neighbourhood spellings that miss the area lookup."""
    src = Sources.read(spark, root)
    return quality.unmapped_neighbourhoods(src.listings, src.area_codes)


def restated_scrapes(spark: SparkSession, root: str) -> DataFrame:
    """Listing scrapes restated with different values by a later file."""
    return quality.restated_scrapes(_listings(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Late-loaded listing rows per scrape month."""
    return quality.late_arrivals(_listings(spark, root))


def duplicate_scrape_rows(spark: SparkSession, root: str) -> DataFrame:
    """Repeated raw listing rows per source file."""
    return quality.duplicate_scrape_rows(_listings(spark, root))


def listing_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile of every raw listing column per month."""
    return quality.listing_column_profile(_listings(spark, root))


def price_outlier_flags(spark: SparkSession, root: str) -> DataFrame:
    """Listing scrapes with extreme prices for their area and room type."""
    return quality.price_outlier_flags(clean.latest_scrapes(_listings(spark, root), "price"))


# market insights

def _dedup(spark: SparkSession, root: str) -> DataFrame:
    return clean.deduplicate_scrapes(_listings(spark, root), None)


def occupancy_by_area_month(spark: SparkSession, root: str) -> DataFrame:
    """Occupancy, booked nights and price per area and month."""
    src = Sources.read(spark, root)
    return insights.occupancy_by_area_month(clean.deduplicate_scrapes(src.listings, None), src.area_codes)


def host_portfolio_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Each host's monthly portfolio."""
    return insights.host_portfolio_monthly(_dedup(spark, root))


def top_hosts_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The ten hosts with most estimated revenue."""
    return insights.top_hosts_by_revenue(_dedup(spark, root))


def price_change_events(spark: SparkSession, root: str) -> DataFrame:
    """Nightly price changes between consecutive scrapes."""
    return insights.price_change_events(clean.latest_scrapes(_listings(spark, root), "price"))


def listing_churn_monthly(spark: SparkSession, root: str) -> DataFrame:
    """New, returning and departed listings per neighbourhood and month."""
    return insights.listing_churn_monthly(_dedup(spark, root))


def price_percentiles_by_area(spark: SparkSession, root: str) -> DataFrame:
    """Exact active price percentiles per area."""
    src = Sources.read(spark, root)
    return insights.price_percentiles_by_area(clean.deduplicate_scrapes(src.listings, None), src.area_codes)


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based median and 90th-percentile active price per area."""
    src = Sources.read(spark, root)
    return insights.approx_price_quantiles(clean.deduplicate_scrapes(src.listings, None), src.area_codes)


def approx_distinct_hosts_by_area_month(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based distinct hosts per neighbourhood and month."""
    return insights.approx_distinct_hosts_by_area_month(_listings(spark, root))


def superhost_price_premium(spark: SparkSession, root: str) -> DataFrame:
    """Superhost price premium per area and room type."""
    src = Sources.read(spark, root)
    return insights.superhost_price_premium(clean.deduplicate_scrapes(src.listings, None), src.area_codes)


def latest_listing_state(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every listing."""
    return insights.latest_listing_state(_dedup(spark, root))


def room_type_mix_by_area(spark: SparkSession, root: str) -> DataFrame:
    """Room type mix of each area's current listings."""
    src = Sources.read(spark, root)
    current = insights.latest_listing_state(clean.latest_scrapes(src.listings, "has_availability"))
    return insights.room_type_mix_by_area(current, src.area_codes)


def review_score_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean review scores per room type and month."""
    return insights.review_score_summary(_dedup(spark, root))


def listing_lifetime(spark: SparkSession, root: str) -> DataFrame:
    """Each listing's life in the data."""
    return insights.listing_lifetime(_dedup(spark, root))


def area_market_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Short-stay market of each area against its population."""
    src = Sources.read(spark, root)
    return insights.area_market_scorecard(clean.deduplicate_scrapes(src.listings, None), src.area_codes,
                                          src.census_g01)


def rent_yield_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Short-stay revenue against monthly median rent per area."""
    src = Sources.read(spark, root)
    return insights.rent_yield_comparison(clean.deduplicate_scrapes(src.listings, None), src.area_codes,
                                          src.census_g02)


def income_revenue_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of revenue per active listing-month with household income."""
    src = Sources.read(spark, root)
    return insights.income_revenue_correlation(clean.deduplicate_scrapes(src.listings, None), src.area_codes,
                                               src.census_g02)


def host_tenure_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Host cohorts by sign-up year."""
    return insights.host_tenure_cohorts(_dedup(spark, root))


def price_band_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Active listings per price band and month."""
    return insights.price_band_distribution(_dedup(spark, root))


def suburb_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Each host's stated suburb resolved to an area."""
    src = Sources.read(spark, root)
    return insights.suburb_resolution(clean.clean_hosts(src.listings), src.suburbs, src.area_codes)


def validate_listing_scrapes(spark: SparkSession, root: str) -> DataFrame:
    """Raw listing rows that break the declared schema or lack their key,
    written to the table ``quarantine``; the cleaned form of all other rows goes
    to ``clean_listings`` beside it."""
    checked = clean.validate_listing_scrapes(_listings(spark, root))
    run = new_run_dir(spark, "validate_listing_scrapes")
    clean.clean_listings(checked.where("reason is null").drop("reason")).write.parquet(f"{run}/clean_listings")
    checked.where("reason is not null").write.parquet(f"{run}/quarantine")
    return spark.read.parquet(f"{run}/quarantine")


# extract files

def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listing_extract_records")


def ingest_listing_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Parse arrived listing extract files into typed raw listing rows, append
    them to a raw listing table and write rejected records, with their
    reason, to a quarantine table."""
    parsed = extracts.parse_records(_records(spark, root))
    run = new_run_dir(spark, "ingest_listing_extracts")
    staged = f"{run}/parsed"
    parsed.write.parquet(staged)
    parsed = spark.read.parquet(staged)
    extracts.rejected_rows(parsed).write.parquet(f"{run}/quarantine")
    extracts.accepted_rows(parsed).write.mode("append").parquet(f"{run}/listing_rows")
    return spark.read.parquet(f"{run}/listing_rows")


def extract_file_report(spark: SparkSession, root: str) -> DataFrame:
    """Shape and load outcome of every arrived extract file."""
    return extracts.file_report(_records(spark, root))


def source_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every arrived source file with folder, month and size."""
    return extracts.manifest(_records(spark, root))


# refresh and checks

def refresh_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Take the raw tables through cleaning, history and the star schema at
    the current run time, writing every layer; returns each table's row count."""
    warehouse = refresh.StoredWarehouse(spark, new_run_dir(spark, "warehouse"))
    refresh.refresh_warehouse(Sources.read(spark, root), warehouse, CURRENT_RUN)
    return warehouse.refreshes().select("table_name", "row_count")


def continue_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Keep one stored warehouse going over three refreshes, each in a session of its own:
    over the rows loaded by the first, over all listing rows, and over these with newly
    arrived extract rows. Returns the row and open-version counts of every table after each."""
    folder = new_run_dir(spark, "continue_warehouse")
    for run_ts in (FIRST_RUN, CURRENT_RUN, NEXT_RUN):
        session = spark.newSession()
        src = Sources.read(session, root)
        rows = src.listings
        if run_ts == FIRST_RUN:
            rows = rows.where(F.col("loaded_at") < F.lit(run_ts).cast("timestamp_ntz"))
        if run_ts == NEXT_RUN:
            rows = rows.unionByName(_new_extract_rows(session, root))
        refresh.refresh_warehouse(replace(src, listings=rows), refresh.StoredWarehouse(session, folder), run_ts)
    return refresh.StoredWarehouse(spark, folder).refreshes()


def check_suite(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the warehouse, then run its 34 declared checks over the
    written tables; one failure count per check."""
    warehouse = refresh.StoredWarehouse(spark, new_run_dir(spark, "warehouse"))
    tables = refresh.refresh_warehouse(Sources.read(spark, root), warehouse, CURRENT_RUN)
    return checks.run_checks(tables)


def host_operator_groups(spark: SparkSession, root: str) -> DataFrame:
    """Hosts grouped into operators: connected through listings that appear
    under more than one host."""
    raw = _listings(spark, root)
    out = graph.component_summary(raw, "host_id", "listing_id", nodes=raw)
    return out.select("host_id", F.col("component").alias("group_id"), F.col("group_nodes").cast("bigint")
                      .alias("group_hosts"), F.col("group_items").cast("bigint").alias("group_listings"))


# streams

def incremental_listing_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Append each arrived extract file to the raw listing rows exactly once,
    as a restartable stream; a second run over the same files adds nothing."""
    run = new_run_dir(spark, "incremental_listing_ingest")
    for _ in range(2):
        streams.ingest_extract_stream(spark, root, f"{run}/out", f"{run}/checkpoint")
    return streams.ingested_rows(spark, f"{run}/out")


def stream_host_latest(spark: SparkSession, root: str) -> DataFrame:
    """The current host table maintained by a stream over arriving listing rows."""
    run = new_run_dir(spark, "stream_host_latest")
    streams.host_latest_stream(spark, root, f"{run}/hosts", f"{run}/checkpoint")
    return streams.current_hosts(spark, f"{run}/hosts")


def stream_area_month_counts(spark: SparkSession, root: str) -> DataFrame:
    """Listing and active counts per neighbourhood and month kept by a stream
    that corrects earlier months when late or restated rows arrive."""
    run = new_run_dir(spark, "stream_area_month_counts")
    streams.area_month_count_stream(spark, root, f"{run}/counts", f"{run}/checkpoint")
    return streams.area_month_counts(spark, f"{run}/counts")


# incremental maintenance

def _new_extract_rows(spark: SparkSession, root: str) -> DataFrame:
    """The accepted extract rows. Parsed records are stored before they are filtered: a filter on
    unstored ones moves below the parsing and splits every record again for each column."""
    path = new_run_dir(spark, "new_extract_rows")
    write_parquet(extracts.parse_records(_records(spark, root)), path)
    return incremental.as_listing_rows(extracts.accepted_rows(spark.read.parquet(path)))


def merge_listing_current(spark: SparkSession, root: str) -> DataFrame:
    """Upsert newly arrived extract rows into the stored current-listings
    table; only listings present in the new rows are recomputed."""
    run = new_run_dir(spark, "merge_listing_current")
    store = GenerationStore(spark, f"{run}/current")
    base = _listings(spark, root)
    store.write(insights.latest_listing_state(clean.deduplicate_scrapes(base, None)))
    new_rows = _new_extract_rows(spark, root)
    return store.write(incremental.merge_current_listings(store.read(), base, new_rows))


def incremental_mart_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Bring the stored neighbourhood mart up to date after new extract rows land,
    recomputing only the neighbourhood-months they can change. The latest scrapes and hosts
    are stored beside the mart, so that the refresh doesn't look for them again."""
    store = GenerationStore(spark, f"{new_run_dir(spark, 'incremental_mart_refresh')}/mart")
    src = Sources.read(spark, root)
    latest = incremental.latest_rows(src.listings)
    store.write(incremental.neighbourhood_mart(incremental.mart_fact(src, latest.scrapes, latest.hosts, CURRENT_RUN)))
    new_rows = _new_extract_rows(spark, root)
    return store.write(incremental.refresh_neighbourhood_mart(store.read(), src, new_rows, CURRENT_RUN, latest))


# lookup tables and keyed gold layout

def load_area_reference(spark: SparkSession, root: str) -> DataFrame:
    """Load the area lookup, census tables and suburb map into typed raw
    tables, writing rejected rows with a reason to a quarantine table; one row
    of counts per table."""
    src = Sources.read(spark, root)
    run = new_run_dir(spark, "load_area_reference")
    counts = []
    for result in lookups.load_lookup_tables(src.area_codes, src.census_g01, src.census_g02, src.suburbs):
        result.loaded.write.parquet(f"{run}/raw/{result.table_name}")
        result.rejected.write.parquet(f"{run}/quarantine/{result.table_name}")
        loaded = spark.read.parquet(f"{run}/raw/{result.table_name}").count()
        rejected = spark.read.parquet(f"{run}/quarantine/{result.table_name}").count()
        counts.append((result.table_name, loaded + rejected, loaded, rejected))
    return spark.createDataFrame(counts, "table_name string, rows_read bigint, rows_loaded bigint, rows_rejected bigint")


# Keyed gold tables and the surrogate key each is organised by.
KEYED_GOLD = [
    ("dim_host", "host_sk"), ("dim_listing", "listing_sk"), ("dim_lga", "lga_sk"), ("dim_suburb", "suburb_sk"),
    ("census_demographics", "lga_sk"), ("census_economics", "lga_sk"),
]


def gold_keyed_layout(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the warehouse, then store the six keyed gold tables range
    partitioned and sorted by surrogate key; one row per stored table."""
    run = new_run_dir(spark, "gold_keyed_layout")
    tables = refresh.refresh_warehouse(Sources.read(spark, root), refresh.StoredWarehouse(spark, f"{run}/warehouse"),
                                       CURRENT_RUN)
    out = []
    for name, key in KEYED_GOLD:
        path = f"{run}/keyed/{name}"
        rows = layout.write_keyed(tables[name], key, path)
        out.append((name, key, path, rows))
    return spark.createDataFrame(out, "table_name string, key string, path string, row_count bigint")


def clean_census_demographics(spark: SparkSession, root: str) -> DataFrame:
    """Census demographics with an integer area code."""
    return _warehouse(spark, root).clean_census_demographics


def census_demographics(spark: SparkSession, root: str) -> DataFrame:
    """Census demographics keyed by area surrogate key."""
    return _warehouse(spark, root).census_demographics


def neighbourhood_price_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly median active price and occupancy per area and their changes from the
    area's previous month, to spot areas where prices move against occupancy."""
    src = Sources.read(spark, root)
    return insights.area_price_trend(clean.deduplicate_scrapes(src.listings, None), src.area_codes)


def listing_survival_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Share of each monthly cohort of new listings still present k months later,
    by the room type they started with."""
    return insights.listing_survival(_listings(spark, root), _dedup(spark, root))


def host_response_to_superhost(spark: SparkSession, root: str) -> DataFrame:
    """Mean active price and free nights of a host's listings in the three
    months before and after each month it gained superhost status."""
    raw = _listings(spark, root)
    return insights.superhost_gain_response(raw, clean.deduplicate_scrapes(raw, None))


def area_supply_vs_rent(spark: SparkSession, root: str) -> DataFrame:
    """Active listings per thousand rented dwellings, per area and month."""
    return market.supply_vs_rent(_dedup(spark, root), read_table(spark, root, "area_codes"),
                                 read_table(spark, root, "census_tenure_area"))


def night_cap_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Entire homes booked for more than 180 nights within twelve months."""
    return market.night_cap_breaches(_dedup(spark, root))


def area_market_concentration(spark: SparkSession, root: str) -> DataFrame:
    """How far active supply sits with few hosts, per area and month."""
    return market.market_concentration(_dedup(spark, root), read_table(spark, root, "area_codes"))


def withdraw_source_files(spark: SparkSession, root: str) -> DataFrame:
    """Takes late and restated files back out of the listing tables and reports the
    versions that come back in their place."""
    return withdrawal.withdraw_files(_listings(spark, root), ("_late.csv", "_restated.csv"),
                                     new_run_dir(spark, "withdraw_source_files"))


# what the warehouse's figures rest on

def fact_row_accounting(spark: SparkSession, root: str) -> DataFrame:
    """Every raw listing row accounted for, per source file: in the fact table, or why not."""
    return audit.row_accounting(_listings(spark, root), read_table(spark, root, "area_codes"))


def published_figure_revisions(spark: SparkSession, root: str) -> DataFrame:
    """How far late and restated scrapes moved each neighbourhood's monthly figures after
    they were first published."""
    return audit.figure_revisions(_listings(spark, root))


def price_guidance(spark: SparkSession, root: str) -> DataFrame:
    """A suggested nightly price for newly appeared listings, beside the price asked."""
    ensure_checkpoint_dir(spark)
    return pricing.price_guidance(_dedup(spark, root))
