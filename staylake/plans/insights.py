"""Market insights over de-duplicated listing scrapes.

Occupancy, host portfolios, price distributions and changes, churn, review
scores, listing lifetimes and area scorecards against census figures. Each
starts from one latest row per listing and scrape date, estimates stays and
revenue the same way as the fact, and aggregates before it ranks or windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions.scalar import month_bucket, revenue_estimate, stay_estimate
from staylake.operators.joins import join_lookup, null_safe_join
from staylake.operators.metrics import pearson
from staylake.plans.history import superhost_transitions
from staylake.sources.schemas import ACCEPTED_ROOM_TYPES


def scrape_base(deduplicated: DataFrame) -> DataFrame:
    """Add month, active flag, stays and revenue to de-duplicated scrapes."""
    return deduplicated.select(
        "*",
        month_bucket("scraped_date").alias("month"),
        F.coalesce(F.col("has_availability"), F.lit(False)).alias("active"),
        stay_estimate().alias("stays"),
        revenue_estimate().alias("revenue"),
    )


def with_area(base: DataFrame, area_codes: DataFrame, how: str = "inner") -> DataFrame:
    """Attach the area code whose name equals the neighbourhood exactly."""
    areas = area_codes.select("lga_code", F.col("lga_name").alias("_area_name"))
    return join_lookup(base, areas, F.col("listing_neighbourhood") == F.col("_area_name"), how).drop("_area_name")


def census_code(c: str = "lga_code") -> Column:
    return F.concat(F.lit("LGA"), F.col(c).cast("string"))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def occupancy_by_area_month(deduplicated: DataFrame, area_codes: DataFrame) -> DataFrame:
    """Listings, active listings, booked nights, occupancy and mean price per
    area and month. Occupancy counts active rows whose free nights lie in 0..30."""
    base = with_area(scrape_base(deduplicated), area_codes)
    in_range = F.col("active") & F.col("availability_30").between(0, 30)
    out = base.groupBy("lga_code", "month").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count(F.when(F.col("active"), 1)).alias("active"),
        F.sum(F.when(in_range, F.col("stays"))).alias("booked_nights"),
        F.count(F.when(in_range, 1)).alias("_n"),
        F.avg(F.when(F.col("active"), F.col("price"))).alias("average_price"),
    )
    return out.select("lga_code", "month", F.col("listings").cast("bigint"), F.col("active").cast("bigint"),
                      F.col("booked_nights").cast("bigint"),
                      _ratio(F.col("booked_nights"), F.col("_n") * 30).alias("occupancy_rate"),
                      F.col("average_price").cast("double"))


def host_portfolio_monthly(deduplicated: DataFrame) -> DataFrame:
    """Per host and month: listings, active listings, neighbourhoods, revenue.

    Rows are first reduced to one per (host, month, listing), so the counts
    that follow are plain counts instead of several distinct aggregates.
    """
    base = scrape_base(deduplicated).where(F.col("host_id").isNotNull())
    per_listing = base.groupBy("host_id", "month", "listing_id").agg(
        F.max(F.col("active").cast("int")).alias("a"), F.sum("revenue").alias("r"))
    listings = per_listing.groupBy("host_id", "month").agg(
        F.count(F.lit(1)).alias("listings"), F.sum("a").alias("active_listings"), F.sum("r").alias("revenue"))
    areas = base.where(F.col("listing_neighbourhood").isNotNull()).groupBy("host_id", "month").agg(
        F.count_distinct("listing_neighbourhood").alias("neighbourhoods"))
    out = listings.join(areas, ["host_id", "month"], "left")
    return out.select("host_id", "month", F.col("listings").cast("bigint"), F.col("active_listings").cast("bigint"),
                      F.coalesce(F.col("neighbourhoods"), F.lit(0)).cast("bigint").alias("neighbourhoods"),
                      F.col("revenue").cast("bigint"))


def top_hosts_by_revenue(deduplicated: DataFrame, k: int = 10) -> DataFrame:
    """The k hosts with the most estimated revenue, ties by host id."""
    base = scrape_base(deduplicated).where(F.col("host_id").isNotNull())
    per_host = base.groupBy("host_id").agg(
        F.sum("revenue").alias("revenue"), F.count_distinct("listing_id").alias("listings")
    ).where(F.col("revenue").isNotNull())
    top = per_host.orderBy(F.col("revenue").desc(), F.col("host_id").asc()).limit(k)
    w = Window.orderBy(F.col("revenue").desc(), F.col("host_id").asc())
    return top.select(F.row_number().over(w).alias("position"), "host_id", F.col("revenue").cast("bigint"),
                      F.col("listings").cast("bigint"))


def price_change_events(deduplicated: DataFrame) -> DataFrame:
    """Every change of a listing's nightly price between consecutive priced scrapes."""
    priced = deduplicated.where(F.col("price").isNotNull()).select("listing_id", "scraped_date", "price")
    w = Window.partitionBy("listing_id").orderBy("scraped_date")
    marked = priced.select("*", F.lag("scraped_date").over(w).alias("previous_date"),
                           F.lag("price").over(w).alias("previous_price"))
    changes = marked.where(F.col("previous_price").isNotNull() & (F.col("price") != F.col("previous_price")))
    return changes.select(
        "listing_id", "scraped_date", "previous_date", "previous_price", "price",
        F.when(F.col("previous_price") != 0,
               F.lit(100.0) * (F.col("price") - F.col("previous_price")) / F.col("previous_price")).alias("change_pct"))


def listing_churn_monthly(deduplicated: DataFrame) -> DataFrame:
    """Per neighbourhood and month: listings present, new, returning after a
    gap, and departed since the previous calendar month."""
    base = scrape_base(deduplicated)
    monthly = base.groupBy("listing_id", "month").agg(
        F.max(F.struct("scraped_date", "listing_neighbourhood")).alias("_l")
    ).select("listing_id", "month", F.col("_l.listing_neighbourhood").alias("listing_neighbourhood"))
    w = Window.partitionBy("listing_id").orderBy("month")
    marked = monthly.select(
        "*",
        F.lag("month").over(w).alias("_prev"),
        F.lead("month").over(w).alias("_next"),
    )
    presence = marked.select(
        "listing_neighbourhood", "month",
        F.lit(1).alias("present"),
        F.col("_prev").isNull().cast("int").alias("new"),
        (F.col("_prev").isNotNull() & (F.col("_prev") != F.add_months("month", -1))).cast("int").alias("returning"),
        F.lit(0).alias("departed"),
    )
    all_months = base.select("month").distinct()
    departures = marked.where(F.col("_next").isNull() | (F.col("_next") != F.add_months("month", 1))).select(
        "listing_neighbourhood", F.add_months("month", 1).alias("month"),
        F.lit(0).alias("present"), F.lit(0).alias("new"), F.lit(0).alias("returning"), F.lit(1).alias("departed"))
    departures = join_lookup(departures, all_months, "month", "left_semi")
    out = presence.unionByName(departures).groupBy("listing_neighbourhood", "month").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ["present", "new", "returning", "departed"]])
    return out.where((F.col("present") + F.col("departed")) > 0)


PERCENTILES = [0.1, 0.25, 0.5, 0.75, 0.9]


def price_percentiles_by_area(deduplicated: DataFrame, area_codes: DataFrame) -> DataFrame:
    """Exact interpolated price percentiles of active rows per area."""
    base = with_area(scrape_base(deduplicated), area_codes).where(F.col("active") & F.col("price").isNotNull())
    out = base.groupBy("lga_code").agg(
        F.count(F.lit(1)).alias("n"), F.percentile("price", PERCENTILES).alias("_p"))
    return out.select("lga_code", F.col("n").cast("bigint"),
                      *[F.col("_p")[i].cast("double").alias(f"p{int(p * 100)}") for i, p in enumerate(PERCENTILES)])


def approx_price_quantiles(deduplicated: DataFrame, area_codes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th-percentile active price per area from a mergeable
    quantile sketch; each estimate is a price present in the data whose rank is
    within about n / accuracy of the target."""
    base = with_area(scrape_base(deduplicated), area_codes).where(F.col("active") & F.col("price").isNotNull())
    out = base.groupBy("lga_code").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("price", [0.5, 0.9], accuracy).alias("_q"))
    return out.select("lga_code", F.col("n").cast("bigint"), F.col("_q")[0].cast("int").alias("p50_estimate"),
                      F.col("_q")[1].cast("int").alias("p90_estimate"))


def approx_distinct_hosts_by_area_month(raw: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct hosts per neighbourhood and month from mergeable HLL sketches
    (Apache DataSketches, 2^lg_config_k buckets: about 0.8% standard error at
    14), with exact row counts. Small groups stay in the sketch's exact list
    mode, so they are counted exactly; the per-group sketches can be stored
    and unioned across months or areas without rereading rows."""
    rows = raw.where(F.col("host_id").isNotNull())
    sketches = rows.groupBy("listing_neighbourhood", month_bucket("scraped_date").alias("month")).agg(
        F.hll_sketch_agg("host_id", lg_config_k).alias("sketch"), F.count(F.lit(1)).alias("rows"))
    return sketches.select("listing_neighbourhood", "month",
                           F.hll_sketch_estimate("sketch").cast("double").alias("hosts_estimate"),
                           F.col("rows").cast("bigint"))


def superhost_price_premium(deduplicated: DataFrame, area_codes: DataFrame) -> DataFrame:
    """Mean active prices of superhost and other listings per area and room
    type, and the superhost premium in percent."""
    base = with_area(scrape_base(deduplicated), area_codes).where(
        F.col("active") & F.col("price").isNotNull() & F.col("host_is_superhost").isNotNull())
    out = base.groupBy("lga_code", "room_type").agg(
        F.avg(F.when(F.col("host_is_superhost"), F.col("price"))).alias("superhost_price"),
        F.avg(F.when(~F.col("host_is_superhost"), F.col("price"))).alias("other_price"))
    premium = F.when(F.col("other_price") != 0,
                     F.lit(100.0) * (F.col("superhost_price") - F.col("other_price")) / F.col("other_price"))
    return out.select("lga_code", "room_type", "superhost_price", "other_price", premium.alias("premium_pct"))


def latest_listing_state(deduplicated: DataFrame) -> DataFrame:
    """One row per listing: its newest scrape's attributes, first and last
    scrape dates and the number of calendar months it was seen."""
    rows = deduplicated.select(
        "listing_id", "scraped_date", month_bucket("scraped_date").alias("month"), "host_id",
        "listing_neighbourhood", "property_type", "room_type", "accommodates", "price", "has_availability")
    out = rows.groupBy("listing_id").agg(
        F.max(F.struct("scraped_date", "host_id", "listing_neighbourhood", "property_type", "room_type",
                       "accommodates", "price", "has_availability")).alias("_l"),
        F.min("scraped_date").alias("first_scraped_date"),
        F.count_distinct("month").alias("months_seen"),
    )
    return out.select(
        "listing_id", F.col("_l.scraped_date").alias("last_scraped_date"), "first_scraped_date",
        F.col("months_seen").cast("int"),
        *[F.col(f"_l.{c}").alias(c) for c in
          ["host_id", "listing_neighbourhood", "property_type", "room_type", "accommodates", "price",
           "has_availability"]])


def room_type_mix_by_area(current_listings: DataFrame, area_codes: DataFrame) -> DataFrame:
    """Share of each accepted room type among an area's current listings."""
    base = with_area(current_listings, area_codes)
    entire, private, shared, hotel = ACCEPTED_ROOM_TYPES
    n = F.count(F.lit(1))
    out = base.groupBy("lga_code").agg(
        n.alias("listings"),
        (F.count(F.when(F.col("room_type") == entire, 1)) / n).alias("entire_home_share"),
        (F.count(F.when(F.col("room_type") == private, 1)) / n).alias("private_room_share"),
        (F.count(F.when(F.col("room_type") == shared, 1)) / n).alias("shared_room_share"),
        (F.count(F.when(F.col("room_type") == hotel, 1)) / n).alias("hotel_room_share"),
        (F.count(F.when(F.col("room_type").isNull() | ~F.col("room_type").isin(*ACCEPTED_ROOM_TYPES), 1)) / n)
        .alias("other_share"),
    )
    return out.select("lga_code", F.col("listings").cast("bigint"), "entire_home_share", "private_room_share",
                      "shared_room_share", "hotel_room_share", "other_share")


SCORES = ["rating", "accuracy", "cleanliness", "checkin", "communication", "value"]


def review_score_summary(deduplicated: DataFrame) -> DataFrame:
    """Mean review scores (over scores present) and total reviews per room type and month."""
    base = scrape_base(deduplicated)
    out = base.groupBy("room_type", "month").agg(
        F.count("review_scores_rating").alias("reviewed"),
        *[F.avg(f"review_scores_{s}").alias(f"avg_{s}") for s in SCORES],
        F.sum("number_of_reviews").alias("total_reviews"))
    return out.select("room_type", "month", F.col("reviewed").cast("bigint"),
                      *[F.col(f"avg_{s}").cast("double") for s in SCORES],
                      F.col("total_reviews").cast("bigint"))


def listing_lifetime(deduplicated: DataFrame) -> DataFrame:
    """First and last month, months present and active, gap months and host
    changes of each listing. The window over a listing's scrapes and the
    aggregate that follows share one partitioning by listing."""
    base = scrape_base(deduplicated)
    w = Window.partitionBy("listing_id").orderBy("scraped_date")
    prev_host = F.lag("host_id").over(w)
    first = F.row_number().over(w) == 1
    marked = base.select("listing_id", "month", "active",
                         F.when(first, 0).otherwise((~F.col("host_id").eqNullSafe(prev_host)).cast("int"))
                         .alias("_host_change"))
    out = marked.groupBy("listing_id").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"),
        F.count_distinct("month").alias("months_present"),
        F.count_distinct(F.when(F.col("active"), F.col("month"))).alias("months_active"),
        F.sum("_host_change").alias("host_changes"))
    span = F.months_between("last_month", "first_month").cast("int") + 1
    return out.select("listing_id", "first_month", "last_month", F.col("months_present").cast("int"),
                      F.col("months_active").cast("int"),
                      (span - F.col("months_present")).cast("int").alias("gap_months"),
                      F.col("host_changes").cast("int"))


def area_market_scorecard(deduplicated: DataFrame, area_codes: DataFrame, census_g01: DataFrame) -> DataFrame:
    """Per area: listings in the latest month, hosts, revenue, population and
    listings per thousand residents."""
    base = with_area(scrape_base(deduplicated), area_codes)
    latest = base.select(F.max("month")).scalar()
    per_area = base.groupBy("lga_code").agg(
        F.count_distinct(F.when(F.col("month") == latest, F.col("listing_id"))).alias("listings_latest"),
        F.count_distinct("host_id").alias("hosts"),
        F.sum("revenue").alias("revenue"))
    areas = area_codes.select("lga_code", "lga_name")
    out = areas.join(per_area, "lga_code", "left")
    pop = census_g01.select(F.col("lga_code_2016").alias("_code"), F.col("tot_p_p").alias("population"))
    out = join_lookup(out, pop, census_code() == F.col("_code"), "left")
    return out.select(
        "lga_code", "lga_name",
        F.coalesce(F.col("listings_latest"), F.lit(0)).cast("bigint").alias("listings_latest"),
        F.coalesce(F.col("hosts"), F.lit(0)).cast("bigint").alias("hosts"),
        F.col("revenue").cast("bigint"), "population",
        _ratio(F.coalesce(F.col("listings_latest"), F.lit(0)) * 1000, F.col("population")).alias("listings_per_1000"))


def _area_revenue_per_active(deduplicated: DataFrame, area_codes: DataFrame) -> DataFrame:
    base = with_area(scrape_base(deduplicated), area_codes)
    per = base.groupBy("lga_code").agg(
        F.sum("revenue").alias("revenue"), F.count(F.when(F.col("active"), 1)).alias("active_rows"))
    return per.select("lga_code", _ratio(F.col("revenue"), F.col("active_rows")).alias("x"))


def rent_yield_comparison(deduplicated: DataFrame, area_codes: DataFrame, census_g02: DataFrame) -> DataFrame:
    """Monthly revenue per active listing against the area's monthly rent
    (median weekly rent * 52 / 12)."""
    per = _area_revenue_per_active(deduplicated, area_codes)
    rent = census_g02.select(F.col("lga_code_2016").alias("_code"),
                             (F.col("median_rent_weekly").cast("double") * 52 / 12).alias("monthly_rent"))
    out = join_lookup(per, rent, census_code() == F.col("_code"), "left")
    return out.select("lga_code", F.col("x").alias("revenue_per_active_month"), "monthly_rent",
                      F.when(F.col("monthly_rent") != 0, F.col("x") / F.col("monthly_rent")).alias("ratio"))


def income_revenue_correlation(deduplicated: DataFrame, area_codes: DataFrame, census_g02: DataFrame) -> DataFrame:
    """Correlation across areas of revenue per active listing-month with median
    weekly household income."""
    per = _area_revenue_per_active(deduplicated, area_codes)
    income = census_g02.select(F.col("lga_code_2016").alias("_code"),
                               F.col("median_tot_hhd_inc_weekly").cast("double").alias("y"))
    pairs = join_lookup(per, income, census_code() == F.col("_code")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull())
    return pairs.agg(F.count(F.lit(1)).alias("n_areas"), pearson(F.col("x"), F.col("y")).alias("correlation"))


def host_tenure_cohorts(deduplicated: DataFrame) -> DataFrame:
    """Hosts grouped by sign-up year (from their latest row): hosts, listings,
    superhost share and revenue per active listing-month."""
    base = scrape_base(deduplicated).where(F.col("host_id").isNotNull())
    hosts = base.groupBy("host_id").agg(
        F.max(F.struct("scraped_date", "loaded_at", "host_since", "host_is_superhost")).alias("_l"),
        F.sum("revenue").alias("revenue"), F.count(F.when(F.col("active"), 1)).alias("active_rows"))
    hosts = hosts.select("host_id", F.year("_l.host_since").alias("cohort_year"),
                         F.coalesce(F.col("_l.host_is_superhost"), F.lit(False)).cast("int").alias("superhost"),
                         "revenue", "active_rows")
    pairs = base.select("host_id", "listing_id").distinct().join(hosts.select("host_id", "cohort_year"), "host_id")
    listings = pairs.groupBy("cohort_year").agg(F.count_distinct("listing_id").alias("listings"))
    cohorts = hosts.groupBy("cohort_year").agg(
        F.count(F.lit(1)).alias("hosts"), F.sum("superhost").alias("superhosts"),
        F.sum("revenue").alias("revenue"), F.sum("active_rows").alias("active_rows"))
    out = null_safe_join(cohorts, listings, ["cohort_year"], "left")
    return out.select(F.col("cohort_year").cast("int"), F.col("hosts").cast("bigint"),
                      F.coalesce(F.col("listings"), F.lit(0)).cast("bigint").alias("listings"),
                      (F.col("superhosts") / F.col("hosts")).alias("superhost_share"),
                      _ratio(F.col("revenue"), F.col("active_rows")).alias("revenue_per_active_month"))


# Nightly price bands: label and inclusive upper bound (prices above the last
# bound fall in '1000+'; negative prices count in the first band).
PRICE_BANDS = [("0-99", 99), ("100-199", 199), ("200-299", 299), ("300-499", 499), ("500-999", 999)]


def price_band(price: Column) -> Column:
    expr = F.when(price.isNull(), F.lit("unknown"))
    for label, upper in PRICE_BANDS:
        expr = expr.when(price <= upper, F.lit(label))
    return expr.otherwise(F.lit("1000+"))


def price_band_distribution(deduplicated: DataFrame) -> DataFrame:
    """Active listing rows per nightly price band and month."""
    base = scrape_base(deduplicated).where(F.col("active"))
    out = base.groupBy("month", price_band(F.col("price")).alias("band")).agg(F.count(F.lit(1)).alias("listings"))
    return out


def suburb_resolution(hosts: DataFrame, suburbs: DataFrame, area_codes: DataFrame) -> DataFrame:
    """Resolve each host's stated suburb to area names through the suburb map:
    'none', 'unique' or 'ambiguous', with the code of the least candidate."""
    candidates = suburbs.where(F.col("suburb_name").isNotNull()).groupBy(
        F.lower(F.trim("suburb_name")).alias("_key")).agg(
        F.count_distinct(F.lower("lga_name")).alias("candidates"), F.min(F.lower("lga_name")).alias("_least"))
    codes = area_codes.groupBy(F.lower("lga_name").alias("_least")).agg(F.min("lga_code").alias("lga_code"))
    candidates = join_lookup(candidates, codes, "_least", "left")
    out = join_lookup(hosts, candidates, F.lower(F.trim("host_neighbourhood")) == F.col("_key"), "left")
    n = F.coalesce(F.col("candidates"), F.lit(0))
    status = F.when(n == 0, F.lit("none")).when(n == 1, F.lit("unique")).otherwise(F.lit("ambiguous"))
    return out.select("host_id", "host_neighbourhood", n.cast("bigint").alias("candidates"), status.alias("status"),
                      F.col("lga_code").cast("bigint"))


def area_price_trend(deduplicated: DataFrame, area_codes: DataFrame) -> DataFrame:
    """Monthly median active nightly price and occupancy per area, with their changes
    from the area's previous month with active prices: the price in percent, the
    occupancy as a difference of rates. The window runs over one row per area and month."""
    base = with_area(scrape_base(deduplicated), area_codes).where("active")
    in_range = F.col("availability_30").between(0, 30)
    monthly = base.groupBy("lga_code", "month").agg(
        F.count("price").alias("active_rows"), F.percentile("price", 0.5).alias("median_price"),
        _ratio(F.sum(F.when(in_range, F.col("stays"))), F.count(F.when(in_range, 1)) * 30).alias("occupancy_rate"),
    ).where("active_rows > 0")
    w = Window.partitionBy("lga_code").orderBy("month")
    prev = F.lag("median_price").over(w)
    return monthly.select(
        "lga_code", "month", F.col("active_rows").cast("bigint"), F.col("median_price").cast("double"),
        prev.cast("double").alias("previous_median"),
        F.when(prev != 0, F.lit(100.0) * (F.col("median_price") - prev) / prev).alias("change_pct"),
        "occupancy_rate", (F.col("occupancy_rate") - F.lag("occupancy_rate").over(w)).alias("occupancy_change"))


def listing_survival(raw: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Share of each monthly cohort of new listings (by first month and the room
    type of their first scrape) still present k months later, up to the last month
    in the data; 0 where none is.

    Each listing is reduced to one row with its months, each cohort to one with its
    counts, so the de-duplicated rows are read once.
    """
    last = raw.where("listing_id is not null").agg(F.max(month_bucket("scraped_date"))).scalar()
    listings = scrape_base(deduplicated).groupBy("listing_id").agg(
        F.min(F.struct("scraped_date", "room_type")).alias("_f"), F.collect_set("month").alias("months"))
    present = listings.select(month_bucket("_f.scraped_date").alias("cohort_month"), F.col("_f.room_type").alias("room_type"),
                              F.explode("months").alias("month"))
    counts = present.groupBy("cohort_month", "room_type", "month").agg(F.count(F.lit(1)).alias("present"))
    cohorts = counts.groupBy("cohort_month", "room_type").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "present"))).alias("found"))
    out = cohorts.select("cohort_month", "room_type", F.col("found")[F.col("cohort_month")].alias("cohort_listings"), "found",
                         F.posexplode(F.sequence("cohort_month", last, F.expr("interval 1 month"))).alias("months_after", "month"))
    out = out.withColumn("present", F.coalesce(F.try_element_at("found", F.col("month")), F.lit(0).cast("bigint")))
    return out.select("cohort_month", "room_type", "months_after", "cohort_listings", "present",
                      (F.col("present") / F.col("cohort_listings")).alias("survival_rate"))


def superhost_gain_response(raw: DataFrame, deduplicated: DataFrame, window_months: int = 3) -> DataFrame:
    """For each month a host gained superhost status, the mean active nightly
    price and free nights of its listings in the ``window_months`` months
    before and from that month on, and the price change in percent.

    Listing rows are first reduced to one row per host and month, so the
    range join to the gain months compares a host's few monthly rows only.
    """
    gains = superhost_transitions(raw).where("gained").select("host_id", F.col("month").alias("gained_month"))
    base = scrape_base(deduplicated).where(F.col("host_id").isNotNull() & F.col("active") & F.col("price").isNotNull())
    monthly = base.groupBy("host_id", "month").agg(
        F.sum("price").alias("p_sum"), F.count(F.lit(1)).alias("p_n"),
        F.sum("availability_30").alias("a_sum"), F.count("availability_30").alias("a_n"))
    m = monthly.withColumnRenamed("host_id", "_h")
    cond = ((F.col("host_id") == F.col("_h"))
            & (F.col("month") >= F.add_months("gained_month", -window_months))
            & (F.col("month") < F.add_months("gained_month", window_months)))
    joined = gains.join(m, cond, "left")
    before = F.col("month") < F.col("gained_month")
    after = F.col("month") >= F.col("gained_month")
    out = joined.groupBy("host_id", "gained_month").agg(
        F.sum(F.when(before, F.col("p_sum"))).alias("pb"), F.sum(F.when(before, F.col("p_n"))).alias("nb"),
        F.sum(F.when(after, F.col("p_sum"))).alias("pa"), F.sum(F.when(after, F.col("p_n"))).alias("na"),
        F.sum(F.when(before, F.col("a_sum"))).alias("ab"), F.sum(F.when(before, F.col("a_n"))).alias("anb"),
        F.sum(F.when(after, F.col("a_sum"))).alias("aa"), F.sum(F.when(after, F.col("a_n"))).alias("ana"))
    price_before = _ratio(F.col("pb"), F.col("nb"))
    price_after = _ratio(F.col("pa"), F.col("na"))
    return out.select(
        "host_id", "gained_month", price_before.alias("price_before"), price_after.alias("price_after"),
        _ratio(F.col("ab"), F.col("anb")).alias("availability_before"),
        _ratio(F.col("aa"), F.col("ana")).alias("availability_after"),
        F.when(price_before != 0, F.lit(100.0) * (price_after - price_before) / price_before).alias("price_change_pct"))
