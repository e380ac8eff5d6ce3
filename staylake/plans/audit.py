"""How far the warehouse's figures can be relied on: what became of every raw row, and
how much published figures moved afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.scalar import month_bucket
from staylake.operators.joins import join_lookup
from staylake.plans.clean import LISTING_KEY, LOAD_ORDER, deduplicate_scrapes

OUTCOMES = ["no_key", "superseded", "no_host", "unknown_area", "in_fact"]


def row_accounting(raw: DataFrame, area_codes: DataFrame) -> DataFrame:
    """Per source file, the raw rows that reached the listing fact and those that did not, by
    the first reason that fits: they lack their key, a later version replaced them (of exact
    copies one counts as the latest), they have no host, or their neighbourhood is no area name.

    Only the latest version of each listing and date can get further than ``superseded``, so the
    last three counts come from these, and ``superseded`` is what is left of the file.
    """
    has_key = F.col("listing_id").isNotNull() & F.col("scraped_date").isNotNull()
    files = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(~has_key).alias("no_key"))
    latest = deduplicate_scrapes(raw, None).select("source_file", "host_id", "listing_neighbourhood")
    areas = area_codes.select(F.col("lga_name").alias("listing_neighbourhood"), F.lit(True).alias("known")).distinct()
    latest = join_lookup(latest, areas, "listing_neighbourhood", "left")
    no_host, known = F.col("host_id").isNull(), F.col("known").isNotNull()
    reached = latest.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("latest"), F.count_if(no_host).alias("no_host"),
        F.count_if(~no_host & ~known).alias("unknown_area"), F.count_if(~no_host & known).alias("in_fact"))
    counts = files.join(reached, files["source_file"].eqNullSafe(reached["source_file"]), "left").drop(reached["source_file"])
    counts = counts.fillna(0, ["latest", "no_host", "unknown_area", "in_fact"])
    return counts.withColumn("superseded", F.col("total_rows") - F.col("no_key") - F.col("latest")).select(
        "source_file", "total_rows", *OUTCOMES)


def figure_revisions(raw: DataFrame) -> DataFrame:
    """Listings and revenue per neighbourhood and month, as published at the start of the next
    month and as they stand now, with the change in percent.

    Both come from one pass: each listing and date keeps its latest version of all, and its latest
    among the rows loaded in time. The two can name different neighbourhoods.
    """
    rest = [c for c in raw.columns if c not in LISTING_KEY and c not in LOAD_ORDER]
    version = F.struct(*LOAD_ORDER, *rest)
    in_time = F.col("loaded_at") < F.add_months(month_bucket("scraped_date"), 1).cast("timestamp_ntz")
    versions = raw.where(F.col("listing_id").isNotNull() & F.col("scraped_date").isNotNull()).groupBy(*LISTING_KEY).agg(
        F.max(version).alias("current"), F.max(F.when(in_time, version)).alias("published"))

    def seen(state: str) -> F.Column:
        revenue = F.when(F.col(f"{state}.has_availability"),
                         (30 - F.col(f"{state}.availability_30")).cast("bigint") * F.col(f"{state}.price"))
        return F.when(F.col(state).isNotNull(), F.struct(
            F.col(f"{state}.listing_neighbourhood").alias("listing_neighbourhood"), F.lit(state).alias("state"), revenue.alias("revenue")))

    states = versions.select("listing_id", month_bucket("scraped_date").alias("month"),
                             F.explode(F.array_compact(F.array(seen("published"), seen("current")))).alias("seen"))

    def of(state: str) -> F.Column:
        return F.col("seen.state") == state

    keys = [F.col("seen.listing_neighbourhood").alias("listing_neighbourhood"), "month"]
    sums = {state: F.sum(F.when(of(state), F.col("seen.revenue"))) for state in ("published", "current")}
    # Once per listing first, so that distinct listings are counted by a plain sum.
    listings = states.groupBy(*keys, "listing_id").agg(
        *[F.max(of(state).cast("int")).alias(f"listings_{state}") for state in sums],
        *[total.alias(f"revenue_{state}") for state, total in sums.items()])
    measures = [f"{what}_{state}" for what in ("listings", "revenue") for state in sums]
    out = listings.groupBy("listing_neighbourhood", "month").agg(*[F.sum(m).alias(m) for m in measures])
    before, now = F.col("revenue_published"), F.col("revenue_current")
    return out.withColumn("revenue_change_pct", F.when(before != 0, 100.0 * (now - before) / before))
