"""Hand-worked cases: row accounting, revised figures and price guidance."""

import datetime as dt
import math
import os
import statistics

import pytest

from staylake import jobs
from staylake.plans import audit, pricing
from test_market import areas, month, scrapes

MAY, JUNE = dt.datetime(2020, 5, 20), dt.datetime(2020, 6, 2)


def test_every_row_is_accounted_for_once(spark):
    kept = month(1, 2020, 5, host_id=1, loaded_at=MAY, source_file="a")
    rows = scrapes(
        spark, kept, kept, kept | {"loaded_at": JUNE, "source_file": "b", "price": 5},  # copies, then a restatement
        month(2, 2020, 5, host_id=1, loaded_at=MAY, source_file="a"), month(2, 2020, 5, host_id=1, loaded_at=MAY, source_file="a"),
        month(None, 2020, 5, host_id=1, source_file="a"), month(3, 2020, 5, source_file="a", listing_neighbourhood="?"),
        month(4, 2020, 5, host_id=1, source_file="a", listing_neighbourhood="bay"),
        month(5, 2020, 5, host_id=1, source_file="b", listing_neighbourhood=None))
    found = {r.source_file: tuple(r)[1:] for r in audit.row_accounting(rows, areas(spark)).collect()}
    assert found == {"a": (7, 1, 3, 1, 1, 1), "b": (2, 0, 0, 0, 1, 1)}


def test_accounting_adds_up_to_the_tables(spark, sf0001):
    rows = jobs.fact_row_accounting(spark, sf0001).collect()
    assert all(r.total_rows == sum(r[c] for c in audit.OUTCOMES) for r in rows)
    assert sum(r.in_fact for r in rows) == jobs.fact_listing(spark, sf0001).count()
    assert sum(r.total_rows for r in rows) == jobs._listings(spark, sf0001).count()


def test_revisions_compare_what_was_known_in_time(spark):
    first = month(1, 2020, 5, price=10, availability_30=20, loaded_at=MAY)
    rows = scrapes(
        spark, first, first | {"price": 20, "loaded_at": JUNE},
        month(2, 2020, 5, price=10, availability_30=10, loaded_at=JUNE),  # late
        month(3, 2020, 5, price=7, availability_30=29, loaded_at=MAY),
        month(3, 2020, 5, price=7, availability_30=29, loaded_at=JUNE, listing_neighbourhood=None))  # moved away
    found = sorted((tuple(r) for r in audit.figure_revisions(rows).collect()), key=str)
    may = dt.date(2020, 5, 1)
    assert found == [("Bay", may, 2, 2, 107, 400, pytest.approx(100 * 293 / 107)), (None, may, 0, 1, None, 7, None)]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_guidance_is_near_the_room_types_median_at_worst(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = jobs.price_guidance(spark, root).collect()
    assert rows and all(r.predicted_price > 0 for r in rows)
    kinds = {}
    for r in rows:
        kinds.setdefault(tuple(r)[1:5], set()).add(r.predicted_price)
    assert all(len(prices) == 1 for prices in kinds.values())
    learned = {}
    for r in jobs._dedup(spark, root).where("price > 0 and scraped_date < (select add_months(trunc(max(scraped_date), 'month'), -2) "
                                            "from {rows})".format(rows=f"parquet.`{root}/listing_scrapes.parquet`")).collect():
        learned.setdefault(r.room_type, []).append(r.price)
    every = statistics.median(p for prices in learned.values() for p in prices)
    asked = [r for r in rows if r.price]
    plain = statistics.mean(abs(math.log(statistics.median(learned.get(r.room_type, [every])) / r.price)) for r in asked)
    assert statistics.mean(abs(math.log(r.predicted_price / r.price)) for r in asked) <= 1.1 * plain


def test_guidance_for_unseen_kinds_and_without_a_past(spark):
    past = [month(n, 2020, 1, price=100, accommodates=2) for n in range(40)]
    months = [month(50 + m, 2020, m, price=0) for m in (2, 3, 4)]
    new = month(99, 2020, 4, price=None, room_type="Boat", accommodates=None, listing_neighbourhood=None)
    found = {r.listing_id: r.predicted_price for r in pricing.price_guidance(scrapes(spark, *past, *months, new)).collect()}
    assert found.keys() == {52, 53, 54, 99} and found[99] == pytest.approx(100)
    assert pricing.price_guidance(scrapes(spark, new)).first().predicted_price == pricing.NO_PRICE
    assert pricing.price_guidance(scrapes(spark)).count() == 0
