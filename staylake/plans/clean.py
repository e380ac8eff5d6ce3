"""The cleaned layer: raw listing, census and lookup rows made ready for history.

Also the de-duplication of raw listing rows (one latest version per listing
and scrape date) and the schema validation that sets bad raw rows apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.scalar import parse_code, title_case
from staylake.operators.rows import fill_blank, fill_null, latest_per_key, lower_case_columns, select_except
from staylake.sources.schemas import LISTING_COLUMNS, MAX_STRING_LENGTH, REVIEW_MEASURES

# Listing columns the warehouse tracks per scrape.
CLEAN_LISTING_COLUMNS = [
    "scrape_id", "scraped_date", "listing_id", "host_id", "listing_neighbourhood", "property_type",
    "room_type", "accommodates", "price", "has_availability", "availability_30",
]
HOST_COLUMNS = ["host_id", "host_name", "host_neighbourhood", "host_since", "host_is_superhost"]
HOST_ATTRIBUTES = HOST_COLUMNS[1:]
# Defaults for blank host attributes: a missing name reads 'unknown', a missing
# neighbourhood the four-letter text 'null'.
HOST_BLANK_DEFAULTS = {"host_name": "unknown", "host_neighbourhood": "null"}
LISTING_KEY = ["listing_id", "scraped_date"]
# Order that decides the latest version of a listing scrape; the remaining
# columns break any tie.
LOAD_ORDER = ["loaded_at", "scrape_id", "source_file"]


def clean_listings(raw: DataFrame) -> DataFrame:
    """Project raw rows to the tracked listing columns; nothing is dropped."""
    return raw.select(*CLEAN_LISTING_COLUMNS)


def clean_reviews(raw: DataFrame) -> DataFrame:
    """Review counts and scores per raw row, missing measures read as 0."""
    return fill_null(raw.select("listing_id", "scraped_date", *REVIEW_MEASURES), {m: 0 for m in REVIEW_MEASURES})


def latest_host_rows(raw: DataFrame, *within: str) -> DataFrame:
    """The host columns of each host's most recent scrape, one row for each value of the
    columns ``within``.

    A NULL scrape date counts as the most recent; ties go to the greatest attributes.
    """
    hosts = raw.where(F.col("host_id").isNotNull()).select(*HOST_COLUMNS, "scraped_date", *within)
    return latest_per_key(
        hosts, ["host_id", *within],
        order=["scraped_date IS NULL", "scraped_date", *HOST_ATTRIBUTES],
    )


def clean_hosts(raw: DataFrame) -> DataFrame:
    """One current row per host from the host's most recent scrape. Blank names and
    neighbourhoods get their defaults."""
    return fill_blank(latest_host_rows(raw).select(*HOST_COLUMNS), HOST_BLANK_DEFAULTS)


def deduplicate_scrapes(raw: DataFrame, count_as: str | None = "versions", loaded_before: str | None = None,
                        joined_by_key: bool = False) -> DataFrame:
    """One row per (listing_id, scraped_date): the last-loaded version.

    Rows with a NULL key part are dropped. ``count_as`` adds the number of raw
    rows the key had. ``loaded_before`` leaves out rows loaded at that time or later.

    Versions of a scrape come in different files, so hardly any meet before the shuffle.
    Rows are therefore shuffled first and sorted once, in parts of even size, instead of
    also being sorted whole input splits at a time. Calls over the same rows that differ in
    ``loaded_before`` share the shuffle. ``joined_by_key`` says that ``raw`` comes from a join on
    the key, which has brought versions together and sorted them already.
    """
    keyed = raw.where(F.col("listing_id").isNotNull() & F.col("scraped_date").isNotNull())
    if not joined_by_key:
        keyed = keyed.repartition(*LISTING_KEY)
    rest = [c for c in raw.columns if c not in LISTING_KEY and c not in LOAD_ORDER]
    among = f"loaded_at < CAST('{loaded_before}' AS TIMESTAMP_NTZ)" if loaded_before else None
    return latest_per_key(keyed, LISTING_KEY, order=[*LOAD_ORDER, *rest], count_as=count_as, among=among)


def latest_scrapes(raw: DataFrame, last_column: str) -> DataFrame:
    """``deduplicate_scrapes`` for readers of no column behind ``last_column``.

    Columns break ties in table order, so the ones behind it never decide which values
    those up to it have. They are left out before rows are sorted and shuffled.
    """
    wanted = raw.columns[:raw.columns.index(last_column) + 1]
    return deduplicate_scrapes(raw.select(*[c for c in raw.columns if c in wanted or c in LOAD_ORDER]), count_as=None)


def validate_listing_scrapes(raw: DataFrame) -> DataFrame:
    """Raw rows with the first rule they break as ``reason``: they lack their key or
    hold a string over the declared length. Sound rows have a NULL reason."""
    too_long = None
    for f in raw.schema.fields:
        if f.name in LISTING_COLUMNS and f.dataType.simpleString() == "string":
            c = F.coalesce(F.length(f.name) > MAX_STRING_LENGTH, F.lit(False))
            too_long = c if too_long is None else (too_long | c)
    reason = (
        F.when(F.col("listing_id").isNull() | F.col("scraped_date").isNull(), F.lit("null_key"))
        .when(too_long, F.lit("too_long"))
    )
    return raw.withColumn("reason", reason)


def clean_census_demographics(g01: DataFrame) -> DataFrame:
    """Integer ``lga_code`` first, then the other census counts in order."""
    g01 = lower_case_columns(g01)
    return g01.select(parse_code("lga_code_2016").alias("lga_code"), *select_except(g01, ["lga_code_2016"]).columns)


def clean_census_economics(g02: DataFrame) -> DataFrame:
    """Integer ``lga_code`` first, then the eight medians and averages."""
    g02 = lower_case_columns(g02)
    return g02.select(parse_code("lga_code_2016").alias("lga_code"), *select_except(g02, ["lga_code_2016"]).columns)


def clean_lga(codes: DataFrame) -> DataFrame:
    return codes.select("lga_code", "lga_name")


def clean_suburbs(suburbs: DataFrame) -> DataFrame:
    """Title-case both names so they read as listings spell them."""
    return suburbs.select(title_case("lga_name").alias("lga_name"), title_case("suburb_name").alias("suburb_name"))
