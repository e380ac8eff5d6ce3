"""Business analyses over the star schema.

They answer: which areas earn most per active listing-month and how their
populations differ; whether revenue tracks the age of an area; which listing
types do best in the best areas; whether hosts concentrate in one area; and
whether single-area hosts earn enough to cover a local mortgage.

Every analysis first aggregates the fact to one row per area, neighbourhood or
host, so ranking, limits and correlation run over small, bounded inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions.scalar import (
    EXACT,
    binned_mean,
    exact_ratio,
    integer_divide,
    month_bucket,
    percent,
)
from staylake.operators.joins import join_lookup
from staylake.operators.metrics import pearson_exact
from staylake.operators.rows import best_per_group, bottom_k, top_k
from staylake.sources.schemas import AGE_BAND_MIDPOINTS, AGE_BANDS


def area_revenue_per_active_listing(fact: DataFrame) -> DataFrame:
    """Revenue per active listing-month per area code: monthly revenue and
    active counts summed over months, divided exactly, 2 places."""
    monthly = fact.groupBy("lga_code", month_bucket("scraped_date").alias("month")).agg(
        F.round(F.sum("estimated_revenue").cast(EXACT), 2).alias("r"),
        F.sum("active_listing").alias("a"),
    )
    per_area = monthly.groupBy("lga_code").agg(F.sum("r").alias("r"), F.sum("a").alias("a"))
    return per_area.select("lga_code", exact_ratio("r", "a").alias("rpl"))


def _top_and_bottom(fact: DataFrame, census_demographics: DataFrame, k: int) -> DataFrame:
    """The k best and k worst areas by revenue per active listing-month, among
    areas with census demographics, labelled ``grp``; ties by area code."""
    areas = area_revenue_per_active_listing(fact)
    census_codes = census_demographics.select("lga_code").distinct()
    areas = join_lookup(areas, census_codes, "lga_code", "left_semi")
    top = top_k(areas, F.col("rpl"), k, ["lga_code"], nulls_first=True).withColumn("grp", F.lit("top"))
    bottom = bottom_k(areas, F.col("rpl"), k, ["lga_code"], nulls_last=True).withColumn("grp", F.lit("bottom"))
    return top.unionByName(bottom)


def revenue_gap(fact: DataFrame, census_demographics: DataFrame, k: int = 3) -> DataFrame:
    """Gap between the mean revenue of the top k (T) and bottom k (B) areas:
    100 * (T - B) / (T + B), 2 places.

    With T = St/nt and B = Sb/nb the gap is 100 (St nb - Sb nt) / (St nb + Sb nt),
    computed on whole cents so it is exact before the one rounding.
    """
    sets = _top_and_bottom(fact, census_demographics, k)
    cents = (F.col("rpl") * 100).cast(EXACT)
    is_top = F.col("grp") == "top"
    s = sets.agg(
        F.sum(F.when(is_top, cents)).alias("st"), F.count(F.when(is_top, cents)).alias("nt"),
        F.sum(F.when(~is_top, cents)).alias("sb"), F.count(F.when(~is_top, cents)).alias("nb"),
    )
    num = (F.col("st") * F.col("nb") - F.col("sb") * F.col("nt")) * 100
    den = F.col("st") * F.col("nb") + F.col("sb") * F.col("nt")
    valid = (F.col("nt") > 0) & (F.col("nb") > 0)
    return s.select(F.when(valid, exact_ratio(num, den)).alias("diff_revenue_percentage"))


def top_bottom_demographics(fact: DataFrame, census_demographics: DataFrame, clean_g01: DataFrame,
                            clean_g02: DataFrame, k: int = 3) -> DataFrame:
    """Population, age bands and household size of the top and bottom k areas."""
    sets = _top_and_bottom(fact, census_demographics, k)
    demo = clean_g01.select("lga_code", F.col("tot_p_p").alias("total_population"), *AGE_BANDS)
    econ = clean_g02.select("lga_code", "average_household_size")
    out = join_lookup(join_lookup(sets, demo, "lga_code", "left"), econ, "lga_code", "left")
    return out.select(
        "grp", F.col("lga_code").cast("bigint"), F.col("rpl").alias("revenue_per_active_listing"),
        "total_population", *AGE_BANDS, "average_household_size")


def _neighbourhood_area_revenue(fact: DataFrame) -> DataFrame:
    """Whole-number revenue per active listing-month per (neighbourhood, area version)."""
    per = fact.groupBy("listing_neighbourhood", "lga_sk", "lga_code").agg(
        F.sum("estimated_revenue").alias("rev"), F.sum("active_listing").alias("act"))
    return per.select("listing_neighbourhood", "lga_sk", "lga_code", integer_divide("rev", "act").alias("x"))


def age_revenue_correlation(fact: DataFrame, census_demographics: DataFrame) -> DataFrame:
    """Correlation across areas of revenue per active listing-month with an age
    estimate: band midpoints weighted by band counts over total persons."""
    x = _neighbourhood_area_revenue(fact)
    ages = census_demographics.select(
        F.col("lga_code").alias("_code"),
        binned_mean(AGE_BAND_MIDPOINTS, "tot_p_p", 1).alias("y"))
    joined = join_lookup(x, ages, F.col("lga_code") == F.col("_code"))
    return pearson_exact(joined.select(F.col("x").cast(EXACT).alias("x"), "y"), "x", "y")


def census_age_correlation(fact: DataFrame, census_economics: DataFrame) -> DataFrame:
    """Correlation of revenue per active listing-month with the census median
    age, over complete pairs only."""
    x = _neighbourhood_area_revenue(fact)
    ages = census_economics.select(F.col("lga_code").alias("_code"), F.col("median_age_persons").alias("y"))
    pairs = join_lookup(x, ages, F.col("lga_code") == F.col("_code")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull())
    return _pearson_with_count(pairs.select(F.col("x").cast(EXACT).alias("x"), F.col("y").cast(EXACT).alias("y")))


def _pearson_with_count(pairs: DataFrame) -> DataFrame:
    s = pairs.agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("y") * F.col("y")).alias("syy"),
    )
    n = F.col("n_pairs").cast(EXACT)
    num = n * F.col("sxy") - F.col("sx") * F.col("sy")
    dx = n * F.col("sxx") - F.col("sx") * F.col("sx")
    dy = n * F.col("syy") - F.col("sy") * F.col("sy")
    coef = F.when((F.col("n_pairs") >= 2) & (dx > 0) & (dy > 0),
                  F.round(num.cast("double") / (F.sqrt(dx.cast("double")) * F.sqrt(dy.cast("double"))), 2))
    return s.select(coef.alias("correlation_coefficient"), F.col("n_pairs").cast("bigint"))


def best_listing_type(fact: DataFrame, k: int = 5) -> DataFrame:
    """In the k neighbourhoods with most revenue per active listing-month, the
    property type, room type and capacity with most stays (ties kept)."""
    per_nb = fact.groupBy("listing_neighbourhood").agg(
        F.sum("estimated_revenue").alias("rev"), F.sum("active_listing").alias("act"))
    per_nb = per_nb.select("listing_neighbourhood", integer_divide("rev", "act").alias("revenue_per_listing"))
    best = top_k(per_nb, F.col("revenue_per_listing"), k, ["listing_neighbourhood"], nulls_first=True)
    # ``best`` holds at most k rows, a proven bound, so it is broadcast.
    rows = fact.join(F.broadcast(best), "listing_neighbourhood", "inner")
    combos = rows.groupBy("listing_neighbourhood", "property_type", "room_type", "accommodates").agg(
        F.sum("number_of_stays").cast("bigint").alias("no_of_stay"),
        F.first("revenue_per_listing").alias("revenue_per_listing"))
    top = best_per_group(combos, ["listing_neighbourhood"], F.col("no_of_stay"), nulls_first=True)
    return top.select("listing_neighbourhood", "property_type", "room_type", "accommodates", "no_of_stay",
                      F.col("revenue_per_listing").cast("bigint"))


CONCENTRATED = "Concentrated in one LGA"
DISTRIBUTED = "Distributed across multiple LGAs"


def _label(count_col: str) -> F.Column:
    return F.when(F.col(count_col) == 1, F.lit(CONCENTRATED)).otherwise(F.lit(DISTRIBUTED)).alias("lga_distribution")


def host_concentration(dim_listing: DataFrame) -> DataFrame:
    """Per host (NULL hosts as one group): distinct neighbourhoods over all its
    listing versions, NULL counting as one, and a concentration label."""
    pairs = dim_listing.select("host_id", "listing_neighbourhood").distinct()
    out = pairs.groupBy("host_id").agg(F.count(F.lit(1)).alias("count_lga"))
    return out.select("host_id", F.col("count_lga").cast("bigint"), _label("count_lga"))


def multi_listing_concentration(dim_listing: DataFrame) -> DataFrame:
    """Concentration of hosts that have more than one listing."""
    hosts = dim_listing.where(F.col("host_id").isNotNull())
    areas = hosts.select("host_id", "listing_neighbourhood").distinct().groupBy("host_id").agg(
        F.count(F.lit(1)).alias("count_lga"))
    listings = hosts.select("host_id", "listing_id").distinct().groupBy("host_id").agg(
        F.count("listing_id").alias("listings"))
    out = listings.where(F.col("listings") > 1).join(areas, "host_id", "inner")
    return out.select("host_id", F.col("listings").cast("bigint"), F.col("count_lga").cast("bigint"),
                      _label("count_lga"))


def _host_revenue(fact: DataFrame) -> DataFrame:
    return fact.groupBy("host_id").agg(F.sum("estimated_revenue").alias("tot_revenue"))


def mortgage_coverage(fact: DataFrame, dim_listing: DataFrame, dim_lga: DataFrame,
                      census_economics: DataFrame) -> DataFrame:
    """The area with most single-area hosts, and the share of those hosts whose
    total revenue covers twelve months of the area's median mortgage."""
    hosts = dim_listing.where(F.col("host_id").isNotNull()).select("host_id", "listing_neighbourhood").distinct()
    single = hosts.groupBy("host_id").agg(
        F.count("listing_neighbourhood").alias("k"), F.min("listing_neighbourhood").alias("nb")
    ).where(F.col("k") == 1)
    single = single.join(_host_revenue(fact), "host_id", "left")
    mortgage = join_lookup(
        dim_lga.select("lga_sk", "lga_name"),
        census_economics.select(F.col("lga_sk").alias("_sk"), "median_mortgage_repay_monthly"),
        F.col("lga_sk") == F.col("_sk"))
    rows = join_lookup(single, mortgage, F.col("nb") == F.col("lga_name"))
    covers = F.coalesce(F.col("tot_revenue") >= F.col("median_mortgage_repay_monthly") * 12, F.lit(False))
    per_area = rows.groupBy("lga_name").agg(
        F.count_distinct("host_id").alias("cnt_hosts"),
        F.count_distinct(F.when(covers, F.col("host_id"))).alias("covering"))
    best = top_k(per_area, F.col("cnt_hosts"), 1, ["lga_name"])
    return best.select("lga_name", F.col("cnt_hosts").cast("bigint"),
                       percent("covering", "cnt_hosts").alias("percent_convering"))


def single_listing_coverage(fact: DataFrame, dim_listing: DataFrame, dim_lga: DataFrame,
                            census_economics: DataFrame) -> DataFrame:
    """Areas ranked by the share of one-listing hosts whose revenue covers
    twelve months of the median mortgage."""
    versions = dim_listing.where(F.col("host_id").isNotNull())
    single = versions.groupBy("host_id").agg(
        F.count_distinct("listing_id").alias("k"),
        F.max(F.struct("scraped_date", "valid_from", "listing_neighbourhood")).alias("_latest"),
    ).where(F.col("k") == 1).select("host_id", F.col("_latest.listing_neighbourhood").alias("nb"))
    single = single.join(_host_revenue(fact), "host_id", "left")
    mortgage = join_lookup(
        dim_lga.select("lga_sk", "lga_name"),
        census_economics.select(F.col("lga_sk").alias("_sk"), "median_mortgage_repay_monthly"),
        F.col("lga_sk") == F.col("_sk"))
    rows = join_lookup(single, mortgage, F.col("nb") == F.col("lga_name"))
    covers = F.coalesce(F.col("tot_revenue") >= F.col("median_mortgage_repay_monthly") * 12, F.lit(False))
    per_area = rows.groupBy("lga_name").agg(
        F.count_distinct("host_id").alias("cnt_hosts"),
        F.count_distinct(F.when(covers, F.col("host_id"))).alias("covering_hosts"))
    per_area = per_area.select("lga_name", "cnt_hosts", "covering_hosts",
                               percent("covering_hosts", "cnt_hosts").alias("percent_covering"))
    # One row per area: the ranking window is over a table bounded by the
    # number of areas.
    w = Window.orderBy(F.col("percent_covering").desc_nulls_last(), F.col("cnt_hosts").desc(),
                       F.col("lga_name").asc())
    return per_area.select("lga_name", F.col("cnt_hosts").cast("bigint"), F.col("covering_hosts").cast("bigint"),
                           "percent_covering", F.row_number().over(w).alias("position"))


def trailing_revenue(fact: DataFrame, months: int = 12) -> DataFrame:
    """Revenue and active listing-months per area over the last ``months``
    months present in the fact."""
    rows = fact.select("lga_code", month_bucket("scraped_date").alias("month"), "estimated_revenue",
                       "active_listing")
    latest = rows.select(F.max("month")).scalar()
    window = rows.where((F.col("month") > F.add_months(latest, -months)) & (F.col("month") <= latest))
    out = window.groupBy("lga_code").agg(
        F.sum("estimated_revenue").alias("revenue_12m"), F.sum("active_listing").alias("active_months"))
    return out.select(F.col("lga_code").cast("bigint"), F.col("revenue_12m").cast("bigint"),
                      F.col("active_months").cast("bigint"),
                      exact_ratio("revenue_12m", "active_months").alias("revenue_per_active_listing"))

