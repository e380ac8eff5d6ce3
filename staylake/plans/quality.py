"""Data-quality reports over raw listing rows.

They find rows that would fail the cleaned layer's checks, keys loaded more
than once, restatements, late loads, repeated rows, column profiles and price
outliers, so that problems are seen before they reach revenue estimates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions.scalar import month_bucket
from staylake.operators.joins import join_lookup, null_safe_join
from staylake.plans.clean import CLEAN_LISTING_COLUMNS, LISTING_KEY
from staylake.sources.schemas import ACCEPTED_ROOM_TYPES, LISTING_COLUMNS, LISTING_FIELDS


def not_null_failures(raw: DataFrame) -> DataFrame:
    """Raw rows whose listing_id is NULL, in cleaned listing columns."""
    return raw.where(F.col("listing_id").isNull()).select(*CLEAN_LISTING_COLUMNS)


def unique_failures(raw: DataFrame) -> DataFrame:
    """(listing_id, scraped_date) keys held by more than one raw row, with the
    row count and the number of distinct rows ignoring load lineage.

    Identical rows are first collapsed with a count, so the per-key step sees
    one row per distinct version.
    """
    keyed = raw.where(F.col("listing_id").isNotNull() & F.col("scraped_date").isNotNull())
    versions = keyed.groupBy(*LISTING_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_key = versions.groupBy(*LISTING_KEY).agg(
        F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("distinct_versions"))
    return per_key.where(F.col("occurrences") > 1).select(
        *LISTING_KEY, F.col("occurrences").cast("bigint"), F.col("distinct_versions").cast("bigint"))


def accepted_values_failures(raw: DataFrame, accepted=ACCEPTED_ROOM_TYPES) -> DataFrame:
    """room_type values outside the accepted list, with their row counts."""
    bad = raw.where(F.col("room_type").isNotNull() & ~F.col("room_type").isin(*accepted))
    return bad.groupBy("room_type").agg(F.count(F.lit(1)).alias("rows"))


def unmapped_neighbourhoods(raw: DataFrame, area_codes: DataFrame) -> DataFrame:
    """Neighbourhood spellings that match no area name exactly, with their row
    and listing counts and the area they match ignoring case and surrounding
    spaces, if any."""
    per_value = raw.groupBy("listing_neighbourhood").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("listing_id").alias("listings"))
    names = area_codes.select(F.col("lga_name").alias("_name"))
    unmatched = join_lookup(per_value, names, F.col("listing_neighbourhood") == F.col("_name"), "left_anti")
    loose = area_codes.groupBy(F.lower(F.trim("lga_name")).alias("_key")).agg(
        F.min("lga_code").alias("suggested_lga_code"))
    out = join_lookup(unmatched, loose, F.lower(F.trim("listing_neighbourhood")) == F.col("_key"), "left")
    return out.select("listing_neighbourhood", F.col("rows").cast("bigint"), F.col("listings").cast("bigint"),
                      F.col("suggested_lga_code").cast("bigint"))


def restated_scrapes(raw: DataFrame) -> DataFrame:
    """Keys with two or more distinct versions (ignoring load lineage), when
    they were first and last loaded, and whether price or availability changed."""
    keyed = raw.where(F.col("listing_id").isNotNull() & F.col("scraped_date").isNotNull())
    versions = keyed.groupBy(*LISTING_COLUMNS).agg(
        F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"))

    def changed(c: str) -> F.Column:
        return (F.count_distinct(c) + F.max(F.col(c).isNull().cast("int"))) > 1

    per_key = versions.groupBy(*LISTING_KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.max("last_loaded_at").alias("last_loaded_at"),
        changed("price").alias("price_changed"),
        changed("availability_30").alias("availability_changed"),
    )
    return per_key.where(F.col("versions") >= 2).select(
        *LISTING_KEY, F.col("versions").cast("bigint"), "first_loaded_at", "last_loaded_at", "price_changed",
        "availability_changed")


def late_arrivals(raw: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per scrape month: rows, rows loaded more than ``late_after_days`` days
    after their scrape date, the largest lag and the last load time."""
    rows = raw.where(F.col("scraped_date").isNotNull()).select(
        month_bucket("scraped_date").alias("month"),
        F.datediff(F.to_date("loaded_at"), F.col("scraped_date")).alias("lag_days"), "loaded_at")
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("lag_days") > late_after_days, 1)).alias("late_rows"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def duplicate_scrape_rows(raw: DataFrame) -> DataFrame:
    """Per source file: rows, rows repeating another row of the same file, and
    rows repeating a row loaded at an earlier time (any file).

    Copies are first collapsed to one counted row per (content, file, load
    time), a map-side combined aggregate, so even a row copied into a third of
    the table reaches the window below as a handful of rows. The window then
    finds each content's earliest load without a self-join.
    """
    collapsed = raw.groupBy("source_file", "loaded_at", *LISTING_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    first_seen = F.min("loaded_at").over(Window.partitionBy(*LISTING_COLUMNS))
    flagged = collapsed.select("source_file", "n", *LISTING_COLUMNS,
                               F.when(first_seen < F.col("loaded_at"), F.col("n")).otherwise(0).alias("_earlier"))
    per_content = flagged.groupBy("source_file", *LISTING_COLUMNS).agg(
        F.sum("n").alias("n"), F.sum("_earlier").alias("earlier"))
    per_file = per_content.groupBy("source_file").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"), F.sum("earlier").alias("earlier"))
    return per_file.select(
        "source_file", F.col("rows").cast("bigint"),
        (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("repeated_in_file"),
        F.col("earlier").cast("bigint").alias("repeated_from_earlier"))


def listing_column_profile(raw: DataFrame) -> DataFrame:
    """Per listing column and scrape month: rows, NULLs, blank strings, exact
    distinct values and the longest string.

    The 22 columns are unpivoted into (column, value-as-text) rows, so a single
    distinct aggregate covers all columns instead of one per column.
    """
    string_cols = [n for n, t in LISTING_FIELDS if t.simpleString() == "string"]
    text = raw.select(
        month_bucket("scraped_date").alias("month"),
        *[F.col(c).cast("string").alias(c) for c in LISTING_COLUMNS])
    long = text.unpivot(["month"], LISTING_COLUMNS, "column_name", "value")
    is_string = F.col("column_name").isin(*string_cols)
    out = long.groupBy("column_name", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("nulls"),
        F.count(F.when(is_string & (F.trim("value") == ""), 1)).alias("blanks"),
        F.count_distinct("value").alias("distinct_values"),
        F.max(F.when(is_string, F.length("value"))).alias("max_length"),
    )
    return out.select("column_name", "month", F.col("rows").cast("bigint"), F.col("nulls").cast("bigint"),
                      F.col("blanks").cast("bigint"), F.col("distinct_values").cast("bigint"),
                      F.col("max_length").cast("int"))


def price_outlier_flags(deduplicated: DataFrame, spread: float = 3.0) -> DataFrame:
    """Listing scrapes priced above q3 + spread * (q3 - q1) of their area and
    room type, or below 1, with that upper fence."""
    priced = deduplicated.where(F.col("price").isNotNull())
    groups = ["listing_neighbourhood", "room_type"]
    fences = priced.groupBy(*groups).agg(F.percentile("price", [0.25, 0.75]).alias("_q"))
    fences = fences.select(*groups, (F.col("_q")[1] + F.lit(spread) * (F.col("_q")[1] - F.col("_q")[0]))
                           .alias("upper_fence"))
    joined = null_safe_join(priced, fences, groups)
    flagged = joined.where((F.col("price") > F.col("upper_fence")) | (F.col("price") < 1))
    return flagged.select("listing_id", "scraped_date", *groups, "price", "upper_fence")
