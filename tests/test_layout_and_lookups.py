"""Keyed gold layout (a round trip that keeps every row, sorted key ranges)
and typed loading of the lookup tables with planted bad rows."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from staylake import jobs
from staylake.operators.joins import join_lookup
from staylake.sources import layout, lookups


def test_keyed_layout_round_trip(spark, sf0001):
    out = {r.table_name: r for r in jobs.gold_keyed_layout(spark, sf0001).collect()}
    assert set(out) == {"dim_host", "dim_listing", "dim_lga", "dim_suburb", "census_demographics",
                        "census_economics"}
    dim = spark.read.parquet(out["dim_listing"].path)
    assert dim.count() == out["dim_listing"].row_count
    assert dim.select("listing_sk").distinct().count() == dim.count()
    key = dim.select("listing_sk").first()[0]
    assert layout.lookup(dim, "listing_sk", key).count() == 1


def test_keyed_files_are_sorted(spark):
    df = spark.range(0, 5000).select(F.md5(F.col("id").cast("string")).alias("k"))
    path = f"{spark.conf.get('spark.sql.warehouse.dir')}/keyed_test"
    layout.write_keyed(df, "k", path, rows_per_file=1000)
    files = sorted(f for f in spark.read.parquet(path).inputFiles())
    ranges = []
    for f in files:
        keys = pq.read_table(f.replace("file:", "")).column("k").to_pylist()
        assert keys == sorted(keys)
        ranges.append((keys[0], keys[-1]))
    ranges.sort()
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


def test_lookup_loading_rejects_bad_rows(spark):
    # Rows made up for the test: an over-long area name and malformed census codes.
    areas = spark.createDataFrame([(1, "Alpha"), (2, "x" * 51)], "LGA_CODE bigint, LGA_NAME string")
    g01 = spark.createDataFrame([("LGA1", 5), ("LGAX", 6), (None, 7)], "LGA_CODE_2016 string, Tot_P_P int")
    g02 = spark.createDataFrame([("LGA1", 30)], "lga_code_2016 string, median_age_persons int")
    suburbs = spark.createDataFrame([("ALPHA", "PORT"), ("ALPHA", "PORT")], "lga_name string, suburb_name string")
    results = {r.table_name: r for r in lookups.load_lookup_tables(areas, g01, g02, suburbs)}
    assert results["area_codes"].loaded.columns == ["lga_code", "lga_name"]
    assert (results["area_codes"].loaded.count(), results["area_codes"].rejected.count()) == (1, 1)
    assert (results["census_g01_area"].loaded.count(), results["census_g01_area"].rejected.count()) == (1, 2)
    assert results["census_g01_area"].loaded.columns == ["lga_code_2016", "tot_p_p"]
    assert results["suburb_area_map"].loaded.count() == 2


def test_load_area_reference_counts_add_up(spark, sf0001):
    for r in jobs.load_area_reference(spark, sf0001).collect():
        assert r.rows_loaded + r.rows_rejected == r.rows_read


def test_only_lookups_proven_small_are_broadcast(spark, capsys):
    rows = spark.range(1000)
    keys = spark.range(0, 1000, 3)  # few bytes, as millions of keys are in a compressed file
    for max_rows, broadcast in ((333, False), (334, True)):
        joined = join_lookup(rows, keys, "id", "left_semi", max_rows=max_rows)
        joined.explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == broadcast
        assert joined.count() == 334
