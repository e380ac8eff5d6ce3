"""Declared schemas of the raw tables.

Column names and types of the listing extract follow the 22 columns that
monthly listing files carry; census tables are bound by name because their
last columns do not follow the male, female, persons order.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 22 listing columns of a monthly extract, in file order, with their types.
LISTING_FIELDS: list[tuple[str, T.DataType]] = [
    ("listing_id", T.LongType()),
    ("scrape_id", T.LongType()),
    ("scraped_date", T.DateType()),
    ("host_id", T.LongType()),
    ("host_name", T.StringType()),
    ("host_since", T.DateType()),
    ("host_is_superhost", T.BooleanType()),
    ("host_neighbourhood", T.StringType()),
    ("listing_neighbourhood", T.StringType()),
    ("property_type", T.StringType()),
    ("room_type", T.StringType()),
    ("accommodates", T.IntegerType()),
    ("price", T.IntegerType()),
    ("has_availability", T.BooleanType()),
    ("availability_30", T.IntegerType()),
    ("number_of_reviews", T.IntegerType()),
    ("review_scores_rating", T.IntegerType()),
    ("review_scores_accuracy", T.IntegerType()),
    ("review_scores_cleanliness", T.IntegerType()),
    ("review_scores_checkin", T.IntegerType()),
    ("review_scores_communication", T.IntegerType()),
    ("review_scores_value", T.IntegerType()),
]
LISTING_COLUMNS = [n for n, _ in LISTING_FIELDS]

# Raw listing rows as appended: the extract columns plus load lineage.
LISTING_SCRAPES = T.StructType(
    [T.StructField(n, t) for n, t in LISTING_FIELDS]
    + [T.StructField("source_file", T.StringType()), T.StructField("loaded_at", T.TimestampNTZType())]
)

# Declared length limit of every string column.
MAX_STRING_LENGTH = 50

# Review measures defaulted to 0 by the cleaned layer.
REVIEW_MEASURES = [
    "number_of_reviews",
    "review_scores_rating",
    "review_scores_accuracy",
    "review_scores_cleanliness",
    "review_scores_checkin",
    "review_scores_communication",
    "review_scores_value",
]

AREA_CODES = T.StructType([T.StructField("lga_code", T.LongType()), T.StructField("lga_name", T.StringType())])

SUBURB_AREA_MAP = T.StructType([T.StructField("lga_name", T.StringType()), T.StructField("suburb_name", T.StringType())])

# Census economics (G02): code, then eight medians and averages in file order.
CENSUS_G02_FIELDS: list[tuple[str, T.DataType]] = [
    ("lga_code_2016", T.StringType()),
    ("median_age_persons", T.IntegerType()),
    ("median_mortgage_repay_monthly", T.IntegerType()),
    ("median_tot_prsnl_inc_weekly", T.IntegerType()),
    ("median_rent_weekly", T.IntegerType()),
    ("median_tot_fam_inc_weekly", T.IntegerType()),
    ("average_num_psns_per_bedroom", T.FloatType()),
    ("median_tot_hhd_inc_weekly", T.IntegerType()),
    ("average_household_size", T.FloatType()),
]
CENSUS_G02 = T.StructType([T.StructField(n, t) for n, t in CENSUS_G02_FIELDS])

# The eleven census age bands (persons columns) and the midpoint in years that
# the age estimate gives each band.
AGE_BAND_MIDPOINTS: list[tuple[str, str]] = [
    ("age_0_4_yr_p", "2.5"),
    ("age_5_14_yr_p", "10"),
    ("age_15_19_yr_p", "17"),
    ("age_20_24_yr_p", "22"),
    ("age_25_34_yr_p", "29.5"),
    ("age_35_44_yr_p", "39.5"),
    ("age_45_54_yr_p", "49.5"),
    ("age_55_64_yr_p", "59.5"),
    ("age_65_74_yr_p", "69.5"),
    ("age_75_84_yr_p", "79.5"),
    ("age_85ov_p", "90"),
]
AGE_BANDS = [c for c, _ in AGE_BAND_MIDPOINTS]

# Room types the fact checks accept.
ACCEPTED_ROOM_TYPES = ["Entire home/apt", "Private room", "Shared room", "Hotel room"]
