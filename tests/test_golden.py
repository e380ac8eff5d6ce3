"""A small warehouse worked out by hand: two areas, three hosts, six listings.

Listing 5 has no host and listing 6 names no known area, so the fact keeps 7
of the 9 rows. Host 10 became a superhost in June; its latest status applies
to every month.
"""

import datetime as dt

import pytest

from staylake.plans import analyses
from staylake.plans.warehouse import Sources, Warehouse
from staylake.sources.schemas import LISTING_COLUMNS, LISTING_SCRAPES

D = dt.date
LOADED = dt.datetime(2020, 7, 1)

# listing, date, host, superhost, neighbourhood, price, has_availability, availability_30, rating
ROWS = [
    (1, D(2020, 5, 11), 10, False, "Alpha", 100, True, 10, 90),
    (2, D(2020, 5, 12), 10, False, "Alpha", 201, True, 25, None),
    (3, D(2020, 5, 11), 20, False, "Alpha", 50, True, 30, 80),
    (1, D(2020, 6, 11), 10, False, "Alpha", 100, True, 0, 90),
    (2, D(2020, 6, 12), 10, True, "Alpha", 201, True, 29, None),
    (3, D(2020, 6, 11), 20, False, "Alpha", 50, False, 30, 80),
    (4, D(2020, 5, 13), 20, False, "Beta", 300, False, 0, 100),
    (5, D(2020, 5, 11), None, False, "Alpha", 70, True, 5, 70),
    (6, D(2020, 5, 11), 30, False, "Nowhere", 80, True, 5, 70),
]


@pytest.fixture(scope="module")
def warehouse(spark):
    raw = []
    for lid, date, host, sh, nb, price, avail, a30, rating in ROWS:
        row = dict.fromkeys(LISTING_COLUMNS)
        row.update(listing_id=lid, scrape_id=1, scraped_date=date, host_id=host, host_name=f"h{host}",
                   host_is_superhost=sh, listing_neighbourhood=nb, price=price, has_availability=avail,
                   availability_30=a30, review_scores_rating=rating, room_type="Private room",
                   property_type="Room", accommodates=2)
        raw.append(tuple(row[c] for c in LISTING_COLUMNS) + ("f.csv", LOADED))
    listings = spark.createDataFrame(raw, LISTING_SCRAPES)
    areas = spark.createDataFrame([(1, "Alpha"), (2, "Beta")], "lga_code bigint, lga_name string")
    g01 = spark.createDataFrame([("LGA1", 100), ("LGA2", 100)], "lga_code_2016 string, tot_p_p int")
    g02 = spark.createDataFrame([("LGA1", 40, 500), ("LGA2", 30, 500)],
                                "lga_code_2016 string, median_age_persons int, median_mortgage_repay_monthly int")
    suburbs = spark.createDataFrame([("ALPHA", "PORT")], "lga_name string, suburb_name string")
    return Warehouse(Sources(listings, areas, g01, g02, suburbs))


def by(rows, *keys):
    return {tuple(r[k] for k in keys): r for r in rows}


def test_fact_keeps_rows_with_host_and_area(warehouse):
    assert warehouse.fact_listing.count() == 7


def test_revenue_per_active_listing_month(warehouse):
    rpl = {r.lga_code: r.rpl for r in analyses.area_revenue_per_active_listing(warehouse.fact_wide).collect()}
    assert rpl == {1: 1241.2, 2: None}


def test_best_listing_type_puts_null_revenue_first(warehouse):
    rows = analyses.best_listing_type(warehouse.fact_wide, k=1).collect()
    assert {r.listing_neighbourhood for r in rows} == {"Beta"}


def test_host_concentration(warehouse):
    rows = {r.host_id: r.lga_distribution for r in analyses.host_concentration(warehouse.dim_listing).collect()}
    assert rows == {20: analyses.DISTRIBUTED, 10: analyses.CONCENTRATED, 30: analyses.CONCENTRATED,
                    None: analyses.CONCENTRATED}


def test_mortgage_coverage(warehouse):
    w = warehouse
    rows = analyses.mortgage_coverage(w.fact_wide, w.dim_listing, w.dim_lga, w.census_economics).collect()
    assert [tuple(r) for r in rows] == [("Alpha", 1, 100.0)]
