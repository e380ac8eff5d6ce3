"""A suggested nightly price for new listings, learned from earlier ones like them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.scalar import month_bucket
from staylake.operators.joins import null_safe_join

# From the attribute that tells most about a price to the one that tells least.
ATTRIBUTES = ["room_type", "accommodates", "listing_neighbourhood", "property_type"]
NEW_MONTHS = 3
# A group's own prices count as much as the wider group's once it has so many listings.
PRIOR_LISTINGS = 50
# Where there is nothing to learn from.
NO_PRICE = 100.0


def price_levels(rows: DataFrame) -> DataFrame:
    """Median log price and count of the listings (``typical``, ``listings``) of each group of equal
    attributes and of the wider groups it lies in; ``level`` is the number of attributes that a
    group fixes. A listing counts once, however often it was scraped."""
    prices = rows.where("price > 0").groupBy("listing_id", *ATTRIBUTES).agg(F.avg(F.ln("price")).alias("log_price"))
    level = sum((1 - F.grouping(a).cast("int") for a in ATTRIBUTES), F.lit(0))
    return prices.rollup(*ATTRIBUTES).agg(level.alias("level"), F.median("log_price").alias("typical"),
                                          F.count(F.lit(1)).alias("listings"))


def price_guidance(listings: DataFrame) -> DataFrame:
    """A price for every listing that first appears in the last three months of the data.

    ``listings`` has one row per listing and date. Prices are learned from the months before:
    each group of equal room type, capacity, neighbourhood and property type has its median,
    drawn towards that of the next wider group the fewer listings it has. So every listing gets a
    price, also one of a kind not seen before, and listings equal in the four get the same one.
    """
    rows = listings.withColumn("month", month_bucket("scraped_date"))
    months = [r["month"] for r in rows.select("month").distinct().orderBy(F.desc("month")).limit(NEW_MONTHS).collect()]
    since = F.lit(min(months, default=None)).cast("date")
    levels = price_levels(rows.where(F.col("month") < since)).checkpoint()

    firsts = rows.groupBy("listing_id").agg(F.min(F.struct("scraped_date", *ATTRIBUTES, "price")).alias("first")).where(
        F.col("first.scraped_date") >= since).select("listing_id", "first.*")
    kinds = firsts.select(*ATTRIBUTES).distinct()
    total = levels.where("level = 0").select(F.col("typical").alias("estimate"))
    kinds = kinds.join(F.broadcast(total), how="left")  # one row at most
    for fixed in range(1, len(ATTRIBUTES) + 1):
        group = ATTRIBUTES[:fixed]
        kinds = null_safe_join(kinds, levels.where(F.col("level") == fixed).select(*group, "typical", "listings"), group, "left")
        own = (F.col("typical") * F.col("listings") + F.col("estimate") * PRIOR_LISTINGS) / (F.col("listings") + PRIOR_LISTINGS)
        kinds = kinds.withColumn("estimate", F.coalesce(own, "estimate")).drop("typical", "listings")
    priced = null_safe_join(firsts, kinds, ATTRIBUTES, "left")
    return priced.select("listing_id", "listing_neighbourhood", "property_type", "room_type", "accommodates", "price",
                         F.coalesce(F.exp("estimate"), F.lit(NO_PRICE)).alias("predicted_price"))
