"""The star schema: four dimensions with a surrogate key per version, the
listing fact, and census tables keyed by area.

Dimension keys hash the version's ``valid_from``, so every version of a host,
listing, area or suburb has its own key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.scalar import is_active, revenue_estimate, stay_estimate, surrogate_key, surrogate_key_sql
from staylake.operators.joins import join_lookup
from staylake.sources.schemas import REVIEW_MEASURES

VALIDITY = ["updated_at", "valid_from", "valid_to"]


def _is_current() -> F.Column:
    return F.col("valid_to").isNull().alias("is_current")


def host_sk() -> F.Column:
    return surrogate_key("scd_id", "valid_from")


def listing_sk() -> F.Column:
    return surrogate_key("listing_id", "scraped_date", "valid_from")


def lga_sk() -> F.Column:
    return surrogate_key("lga_code", "valid_from")


def dim_host(history: DataFrame) -> DataFrame:
    return history.select(
        host_sk().alias("host_sk"), "host_id", "host_name", "host_neighbourhood", "host_since",
        "host_is_superhost", *VALIDITY, _is_current())


DIM_LISTING_ATTRIBUTES = [
    "listing_id", "scraped_date", "host_id", "listing_neighbourhood", "property_type", "room_type",
    "accommodates", "has_availability", "availability_30",
]


def dim_listing(history: DataFrame) -> DataFrame:
    """Every listing version; price and scrape id stay in the history."""
    return history.select(listing_sk().alias("listing_sk"), *DIM_LISTING_ATTRIBUTES, *VALIDITY, _is_current())


def dim_lga(history: DataFrame) -> DataFrame:
    return history.select(lga_sk().alias("lga_sk"), "lga_code", "lga_name", *VALIDITY, _is_current())


def dim_suburb(history: DataFrame) -> DataFrame:
    return history.select(
        surrogate_key("lga_name", "suburb_name", "valid_from").alias("suburb_sk"),
        "lga_name", "suburb_name", *VALIDITY, _is_current())


FACT_COLUMNS = [
    "listing_sk", "host_sk", "lga_sk", "scraped_date", "price", "availability_30", *REVIEW_MEASURES,
    "active_listing", "number_of_stays", "estimated_revenue",
]
# Attributes the marts and analyses read next to the fact; carrying them
# through the one join that builds the fact saves joining the dimensions back.
FACT_CONTEXT = [
    "listing_id", "host_id", "listing_neighbourhood", "property_type", "room_type", "accommodates",
    "host_is_superhost", "host_neighbourhood", "lga_code", "lga_name",
]


def with_reviews(listing_history: DataFrame, reviews: DataFrame) -> DataFrame:
    """Listing versions with the review measures of their scrape, missing ones read as 0."""
    rows = reviews.selectExpr("listing_id", "scraped_date", *[f"coalesce({m}, 0) AS {m}" for m in REVIEW_MEASURES])
    return listing_history.join(rows, ["listing_id", "scraped_date"], "inner")


def fact_listing_wide(
    listing_history: DataFrame,
    host_dim: DataFrame,
    lga_dim: DataFrame,
    reviews: DataFrame | None = None,
) -> DataFrame:
    """The listing fact plus the listing, host and area attributes it was built from.

    One row per open listing version whose host has an open version and whose
    neighbourhood is exactly the name of an open area version. Review measures
    come from ``reviews``, the latest raw version of the same listing and date, missing
    measures read as 0; without ``reviews``, the history has them already.
    """
    listings = listing_history.where("valid_to IS NULL").select(
        "listing_id", "scraped_date", "valid_from", "host_id", "listing_neighbourhood", "property_type", "room_type",
        "accommodates", "price", "has_availability", "availability_30", *(REVIEW_MEASURES if reviews is None else []))
    hosts = host_dim.where("is_current").select("host_sk", "host_id", "host_is_superhost", "host_neighbourhood")
    areas = lga_dim.where("is_current").select("lga_sk", "lga_code", "lga_name")

    # Reviews share the listing key (and its partitioning); hosts are joined on
    # host_id, where adaptive execution splits a heavily loaded host; areas are
    # a lookup of bounded size and are broadcast. The listing's surrogate key is
    # a digest that doesn't compress, so it is made after the shuffles.
    joined = (listings if reviews is None else with_reviews(listings, reviews)).join(hosts, "host_id", "inner")
    joined = join_lookup(joined, areas, F.col("listing_neighbourhood") == F.col("lga_name"))
    return joined.selectExpr(
        f"{surrogate_key_sql('listing_id', 'scraped_date', 'valid_from')} AS listing_sk", "host_sk", "lga_sk",
        "scraped_date", "price", "availability_30", *REVIEW_MEASURES,
        "CASE WHEN has_availability THEN 1 ELSE 0 END AS active_listing",
        "CAST(CASE WHEN has_availability THEN 30 - availability_30 END AS int) AS number_of_stays",
        "CAST(CASE WHEN has_availability THEN 30 - availability_30 END AS bigint) * CAST(price AS bigint)"
        " AS estimated_revenue",
        *FACT_CONTEXT,
    )


def fact_listing(wide: DataFrame) -> DataFrame:
    return wide.select(*FACT_COLUMNS)


def enrich_fact(fact: DataFrame, listing_dim: DataFrame, host_dim: DataFrame, lga_dim: DataFrame) -> DataFrame:
    """A stored fact with the listing, host and area attributes of its keys
    joined back, as the marts read it."""
    listings = listing_dim.select("listing_sk", "listing_id", "host_id", "listing_neighbourhood", "property_type",
                                  "room_type", "accommodates")
    hosts = host_dim.select("host_sk", "host_is_superhost", "host_neighbourhood")
    areas = lga_dim.select("lga_sk", "lga_code", "lga_name")
    joined = fact.join(listings, "listing_sk", "inner").join(hosts, "host_sk", "inner")
    return join_lookup(joined, areas, "lga_sk")


def census_keyed(clean_census: DataFrame, lga_dim: DataFrame) -> DataFrame:
    """Prepend the area surrogate key; one row per census row and area version."""
    keys = lga_dim.select("lga_sk", F.col("lga_code").alias("_code"))
    joined = join_lookup(clean_census, keys, F.col("lga_code") == F.col("_code"))
    return joined.select("lga_sk", *clean_census.columns)


def fact_point_in_time(deduplicated: DataFrame, host_versions: DataFrame, area_codes: DataFrame) -> DataFrame:
    """Each listing scrape with the host attributes valid on its scrape date.

    The host versions are dated (valid_from, valid_to) ranges per host; the
    range join is an equi-join on host_id plus the date condition, so it
    shuffles by host and compares only within one host's versions.
    """
    rows = deduplicated.where(F.col("host_id").isNotNull())
    v = host_versions.select(
        F.col("host_id").alias("_h"), "host_name", "host_is_superhost",
        F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"))
    cond = (
        (F.col("host_id") == F.col("_h"))
        & (F.col("_from") <= F.col("scraped_date"))
        & (F.col("_to").isNull() | (F.col("scraped_date") < F.col("_to")))
    )
    joined = rows.select(
        "listing_id", "scraped_date", "host_id", "listing_neighbourhood", "price", "has_availability",
        "availability_30").join(v, cond, "inner")
    areas = area_codes.select(F.col("lga_code"), F.col("lga_name").alias("_name"))
    joined = join_lookup(joined, areas, F.col("listing_neighbourhood") == F.col("_name"), how="left")
    return joined.select(
        "listing_id", "scraped_date", "host_id", "host_name", "host_is_superhost", "lga_code", "price",
        is_active().alias("active_listing"), stay_estimate().alias("number_of_stays"),
        revenue_estimate().alias("estimated_revenue"))
