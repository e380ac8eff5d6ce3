"""Short-stay supply set against the rental market, the yearly night cap and its hosts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.operators.joins import join_lookup
from staylake.plans.insights import census_code, scrape_base, with_area

NIGHT_CAP = 180  # booked nights within twelve months
ENTIRE_HOME = "Entire home/apt"


def supply_vs_rent(deduplicated: DataFrame, area_codes: DataFrame, tenure: DataFrame) -> DataFrame:
    """Active listings per thousand rented dwellings, per area and month."""
    listings = with_area(scrape_base(deduplicated), area_codes).groupBy("lga_code", "month", "listing_id").agg(
        F.max("active").alias("active"))
    monthly = listings.groupBy("lga_code", "month").agg(F.count(F.when(F.col("active"), 1)).alias("active_listings"))
    rented = tenure.groupBy(F.col("lga_code_2016").alias("_code")).agg(F.max("rented_total").alias("rented_dwellings"))
    out = join_lookup(monthly, rented, census_code() == F.col("_code"), "left")
    return out.select("lga_code", "month", "active_listings", "rented_dwellings", F.when(
        F.col("rented_dwellings") != 0, 1000 * F.col("active_listings") / F.col("rented_dwellings")).alias("active_per_1000_rented"))


def night_cap_breaches(deduplicated: DataFrame, cap: int = NIGHT_CAP) -> DataFrame:
    """Entire homes whose booked nights exceed ``cap`` in some twelve months in a row.

    A month counts with its last scrape. Totals can only rise in months that have one,
    so months without a row need none. The window holds one row per month of a listing.
    """
    last = scrape_base(deduplicated).groupBy("listing_id", "month").agg(F.max(F.struct(
        "scraped_date", "room_type", "active", "availability_30", "host_id", "listing_neighbourhood")).alias("last"))
    booked = (F.col("last.room_type") == ENTIRE_HOME) & F.col("last.active") & F.col("last.availability_30").between(0, 30)
    number = F.year("month") * 12 + F.month("month")
    year = Window.partitionBy("listing_id").orderBy(number).rangeBetween(-11, 0)
    totals = last.withColumn("nights", F.when(booked, 30 - F.col("last.availability_30")).otherwise(0)).withColumn(
        "total", F.sum("nights").over(year))
    over = totals.where(F.col("total") > cap).groupBy("listing_id").agg(
        F.min(F.struct("month", "total", "last")).alias("first"), F.max("total").alias("peak_nights"))
    return over.select("listing_id", F.col("first.month").alias("first_month_over"), F.col("first.total").alias("nights"),
                       "peak_nights", "first.last.host_id", "first.last.listing_neighbourhood")


def market_concentration(deduplicated: DataFrame, area_codes: DataFrame) -> DataFrame:
    """How far the active listings of an area and month belong to few hosts, and to
    hosts with several listings in any area that month."""
    active = scrape_base(deduplicated).where(F.col("active") & F.col("host_id").isNotNull())
    holdings = with_area(active, area_codes).select("lga_code", "month", "host_id", "listing_id").distinct()
    hosts = holdings.groupBy("lga_code", "month", "host_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("listing_id").alias("low"), F.max("listing_id").alias("high"))
    everywhere = Window.partitionBy("month", "host_id")  # one row per area
    hosts = hosts.withColumn("several", F.min("low").over(everywhere) < F.max("high").over(everywhere))
    total = F.sum("n")
    return hosts.groupBy("lga_code", "month").agg(
        total.alias("holdings"), F.count(F.lit(1)).alias("hosts"), (F.max("n") / total).alias("top_host_share"),
        (F.sum(F.col("n") * F.col("n")) / (total * total)).alias("concentration_index"),
        (F.sum(F.when(F.col("several"), F.col("n")).otherwise(0)) / total).alias("multi_listing_share"))
