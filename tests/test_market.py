"""Hand-worked cases: the yearly night cap, host concentration, survival, price trend, withdrawn files."""

import datetime as dt

from staylake import jobs
from staylake.plans import insights, market, withdrawal
from staylake.sources.schemas import LISTING_SCRAPES


def scrapes(spark, *rows):
    """Listing rows from the named columns; all others are NULL."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in LISTING_SCRAPES.fields) for r in rows], LISTING_SCRAPES)


def month(listing, year, number, **columns):
    return {"listing_id": listing, "scraped_date": dt.date(year, number, 10), "room_type": "Entire home/apt",
            "has_availability": True, "listing_neighbourhood": "Bay"} | columns


def areas(spark):
    return spark.createDataFrame([(1, "Bay"), (2, "Hill")], "lga_code bigint, lga_name string")


def test_night_cap_needs_more_than_180_nights_within_twelve_months(spark):
    six = [month(1, 2020, m, availability_30=0) for m in range(1, 7)]  # 180 nights exactly
    late = month(1, 2021, 1, availability_30=0)  # January 2020 is out of its twelve months
    assert market.night_cap_breaches(scrapes(spark, *six, late)).count() == 0
    seventh = month(1, 2020, 12, availability_30=29, host_id=7)
    row, = market.night_cap_breaches(scrapes(spark, *six, seventh)).collect()
    assert tuple(row) == (1, dt.date(2020, 12, 1), 181, 181, 7, "Bay")


def test_concentration_counts_a_hosts_listings_in_all_areas(spark):
    rows = scrapes(spark, *(month(n, 2020, 5, host_id=h, listing_neighbourhood=a)
                            for n, h, a in [(1, 1, "Bay"), (2, 1, "Hill"), (3, 2, "Bay"), (4, 3, "Bay"), (5, 3, "Bay")]))
    found = {r.lga_code: tuple(r)[2:] for r in market.market_concentration(rows, areas(spark)).collect()}
    assert found == {1: (4, 3, 0.5, 0.375, 0.75), 2: (1, 1, 1.0, 1.0, 1.0)}


def test_survival_is_zero_until_the_last_month_of_the_data(spark):
    rows = scrapes(spark, month(1, 2020, 5), month(1, 2020, 7), month(2, 2020, 5), month(3, 2020, 8))
    found = sorted(tuple(r) for r in insights.listing_survival(rows, rows).collect())
    may, august = dt.date(2020, 5, 1), dt.date(2020, 8, 1)
    assert found == [(may, "Entire home/apt", 0, 2, 2, 1.0), (may, "Entire home/apt", 1, 2, 0, 0.0),
                     (may, "Entire home/apt", 2, 2, 1, 0.5), (may, "Entire home/apt", 3, 2, 0, 0.0),
                     (august, "Entire home/apt", 0, 1, 1, 1.0)]


def test_price_trend_shows_prices_rising_while_occupancy_falls(spark):
    rows = scrapes(spark, month(1, 2020, 5, price=100, availability_30=0), month(1, 2020, 6, price=150, availability_30=15))
    _, june = insights.area_price_trend(rows, areas(spark)).orderBy("month").collect()
    assert (june.change_pct, june.occupancy_rate, june.occupancy_change) == (50.0, 0.5, -0.5)


def test_withdrawn_files_give_way_to_the_versions_before(spark, tmp_path):
    first, second = dt.datetime(2020, 6, 1), dt.datetime(2020, 7, 1)
    rows = scrapes(spark, month(1, 2020, 5, price=10, loaded_at=first, source_file="a.csv"),
                   month(1, 2020, 5, price=20, loaded_at=second, source_file="a_late.csv"),
                   month(2, 2020, 5, price=30, loaded_at=second, source_file="a_late.csv"),
                   month(3, 2020, 5, price=40, loaded_at=first, source_file=None))
    found = withdrawal.withdraw_files(rows, ("_late.csv",), f"{tmp_path}/once").orderBy("listing_id")
    assert [tuple(r)[2:] for r in found.collect()] == [("a_late.csv", "restored", 20, 10, "a.csv"),
                                                       ("a_late.csv", "removed", 30, None, None)]
    kept = spark.read.parquet(f"{tmp_path}/once/listing_scrapes")
    assert kept.count() == 2 and spark.read.parquet(f"{tmp_path}/once/withdrawn").count() == 2
    assert withdrawal.withdraw_files(kept, ("_late.csv",), f"{tmp_path}/again").count() == 0


def test_rows_that_pass_validation_reach_the_cleaned_table(spark, tmp_path):
    rows = scrapes(spark, month(1, 2020, 5), month(None, 2020, 5), month(2, 2020, 5, property_type="x" * 5000))
    rows.write.parquet(f"{tmp_path}/listing_scrapes.parquet")
    bad = jobs.validate_listing_scrapes(spark, str(tmp_path))
    assert sorted(r.reason for r in bad.collect()) == ["null_key", "too_long"]
    folder = bad.inputFiles()[0].rsplit("/", 2)[0]
    assert [r.listing_id for r in spark.read.parquet(f"{folder}/clean_listings").collect()] == [1]
