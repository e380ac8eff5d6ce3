"""The stored warehouse and the refresh that brings it up to date.

Layout under the warehouse's folder::

    refreshes/<attempt>/<table>   every table that one refresh wrote
    commits/gen=NNNNNN            one per completed refresh: its run time, tables and counts

A refresh writes to a folder of its own and commits all its tables at once, at the
end. Readers take the tables of one commit, so they never mix two refreshes, and a
refresh that stops midway leaves the state before it in place. The next refresh,
in this session or another, continues the history of the last one committed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from staylake.operators.rows import quote
from staylake.operators.scd2 import assert_unique_keys, merge_versions, run_timestamp
from staylake.plans import clean, history, marts, star
from staylake.plans.warehouse import Sources, Warehouse
from staylake.sources.tables import GenerationStore, write_parquet

CLEAN_TABLES = ["clean_listings", "clean_hosts", "clean_reviews", "clean_census_demographics",
                "clean_census_economics", "clean_lga", "clean_suburbs"]
MARTS = {"mart_listing_neighbourhood": marts.mart_listing_neighbourhood, "mart_property_type": marts.mart_property_type,
         "mart_host_neighbourhood": marts.mart_host_neighbourhood}
# Tables that serve the others and are not listed among a refresh's results.
WORK_TABLES = ["deduplicated_listings", "fact_listing_wide"]
# Small tables are written side by side.
WRITERS = 4


@dataclass(frozen=True)
class Snapshot:
    """The tables of one completed refresh."""

    spark: SparkSession
    run_ts: dt.datetime
    paths: Mapping[str, str]

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.paths[table])


class StoredWarehouse:
    """A warehouse kept in one folder over many refreshes. One writer at a time is assumed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.commits = GenerationStore(spark, f"{self.root}/commits")

    def snapshot(self, before: str | None = None) -> Snapshot | None:
        """The last completed refresh, or the last one with a run time earlier than ``before``."""
        for path in reversed(self.commits.complete_paths()):
            tables = self.spark.read.parquet(path).select("run_ts", "table_name", "folder").collect()
            if before is None or tables[0]["run_ts"] < dt.datetime.fromisoformat(before):
                return Snapshot(self.spark, tables[0]["run_ts"],
                                {t["table_name"]: f"{self.root}/{t['folder']}" for t in tables})
        return None

    def refreshes(self) -> DataFrame:
        """(run_ts, table_name, row_count, open_versions) of all completed refreshes; of several
        at one run time, the last. Marts and work tables are left out."""
        rows = self.spark.read.option("basePath", self.commits.root).parquet(*self.commits.complete_paths())
        latest = rows.groupBy("run_ts", "table_name").agg(F.max(F.struct("gen", "row_count", "open_versions")).alias("last"))
        return latest.where(~F.col("table_name").isin(*WORK_TABLES, *MARTS)).select(
            "run_ts", "table_name", "last.row_count", "last.open_versions")

    def commit(self, run_ts: str, folder: str, written: Mapping[str, Observation]) -> None:
        """Make the tables ``written`` to ``folder`` the warehouse's state, in one step."""
        counts = table_counts(self.spark, written).withColumns({
            "run_ts": run_timestamp(run_ts), "folder": F.concat(F.lit(f"{folder}/"), "table_name")})
        self.commits.write(counts.coalesce(1))

    def publish_marts(self) -> None:
        """Point the catalog's mart views at the last completed refresh. Views outlast the session,
        and with a persistent catalog the application."""
        state = self.snapshot()
        for name in MARTS:
            self.spark.sql(f"CREATE OR REPLACE VIEW {quote(name)} AS SELECT * FROM parquet.{quote(state.paths[name])}")


def refresh_warehouse(sources: Sources, warehouse: StoredWarehouse, run_ts: str) -> dict[str, DataFrame]:
    """Refresh ``warehouse`` at ``run_ts`` and return the tables written.

    Raw listing rows are first reduced to one latest version per listing and scrape
    date, which every later table reads as stored. Each history table takes up the
    history of the last refresh with an earlier run time (or starts empty). Refreshing
    again at the run time of the last refresh replaces it; going further back is an error.
    """
    spark = warehouse.spark
    last = warehouse.snapshot()
    if last is not None and last.run_ts > dt.datetime.fromisoformat(run_ts):
        raise ValueError(f"the warehouse already stands at {last.run_ts}, after {run_ts}")
    previous = warehouse.snapshot(before=run_ts)
    folder = f"refreshes/{''.join(filter(str.isdigit, run_ts))}-{uuid.uuid4().hex[:12]}"
    out: dict[str, DataFrame] = {}
    written: dict[str, Observation] = {}

    def write(tables: Mapping[str, DataFrame]) -> None:
        paths = {name: f"{warehouse.root}/{folder}/{name}" for name in tables}
        with ThreadPoolExecutor(WRITERS) as pool:
            written.update(zip(tables, pool.map(lambda name: write_counted(tables[name], paths[name]), tables)))
        out.update({name: spark.read.parquet(path) for name, path in paths.items()})

    write({"deduplicated_listings": clean.deduplicate_scrapes(sources.listings, count_as=None)})
    dedup = out["deduplicated_listings"]
    cleaned = Warehouse(Sources(dedup, sources.area_codes, sources.census_g01, sources.census_g02, sources.suburbs),
                        run_times=(run_ts,), listings_deduplicated=True)
    write({name: getattr(cleaned, name) for name in CLEAN_TABLES})

    # (batch, keys, tracked columns, key text). Host and listing batches are unique by
    # construction; the lookup batches come from files and are checked.
    batches = {
        "history_hosts": (out["clean_hosts"], ["host_id"], history.HOST_TRACKED, "host_id"),
        "history_listings": (history.listing_batch(dedup, deduplicated=True), clean.LISTING_KEY,
                             history.LISTING_TRACKED, "surrogate_key"),
        "history_lga": (history.lga_batch(out["clean_lga"]), ["lga_code"], ["lga_name"], "lga_code"),
        "history_suburbs": (history.suburb_batch(out["clean_suburbs"]), ["surrogate_key"], ["suburb_name"], "surrogate_key"),
    }
    for name in ("history_lga", "history_suburbs"):
        assert_unique_keys(*batches[name][:2])
    write({name: merge_versions(previous and previous.read(name), *batch, run_ts) for name, batch in batches.items()})

    write({"dim_host": star.dim_host(out["history_hosts"]), "dim_listing": star.dim_listing(out["history_listings"]),
           "dim_lga": star.dim_lga(out["history_lga"]), "dim_suburb": star.dim_suburb(out["history_suburbs"])})
    # The fact and the census tables are written after the dimensions they read.
    areas = out["dim_lga"].where("is_current")
    write({"fact_listing_wide": star.fact_listing_wide(out["history_listings"], out["dim_host"], out["dim_lga"], dedup),
           "census_demographics": star.census_keyed(out["clean_census_demographics"], areas),
           "census_economics": star.census_keyed(out["clean_census_economics"], areas)})
    wide = out["fact_listing_wide"]
    write({"fact_listing": star.fact_listing(wide)} | {name: mart(wide) for name, mart in MARTS.items()})

    warehouse.commit(run_ts, folder, written)
    warehouse.publish_marts()
    return out


def write_counted(df: DataFrame, path: str) -> Observation:
    """Store ``df`` and count its rows on the way, so that the stored table isn't read for it.
    Open versions are counted where rows have a ``valid_to``."""
    counts, rows = Observation(), F.count(F.lit(1)).alias("row_count")
    still_open = [F.count_if(F.col("valid_to").isNull()).alias("open_versions")] if "valid_to" in df.columns else []
    write_parquet(df.observe(counts, rows, *still_open), path)
    return counts


def table_counts(spark: SparkSession, written: Mapping[str, Observation]) -> DataFrame:
    """(table_name, row_count, open_versions) of each table ``written`` by ``write_counted``."""
    rows = [(name, counts.get["row_count"], counts.get.get("open_versions")) for name, counts in written.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, open_versions bigint")
