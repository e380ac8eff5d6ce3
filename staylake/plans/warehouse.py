"""The warehouse as a set of lazily built layers over the raw tables.

``Warehouse`` composes cleaning, history and the star schema as DataFrames.
Nothing is computed until an output is used; with a ``store_root`` each
history run is written as a generation and read back before the next run, the
way the refresh job keeps history between runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from staylake.operators.scd2 import replay_runs
from staylake.plans import clean, history, star
from staylake.sources.schemas import AREA_CODES, CENSUS_G02, LISTING_SCRAPES, REVIEW_MEASURES, SUBURB_AREA_MAP
from staylake.sources.tables import GenerationStore, new_run_dir, read_table, write_parquet

# Run times of the warehouse: the first run on 1 November 2020 saw the rows
# loaded by then; the current run on 1 October 2021 sees every row; the next one,
# on 1 November, also those of extract files that have arrived since.
FIRST_RUN = "2020-11-01 00:00:00"
CURRENT_RUN = "2021-10-01 00:00:00"
NEXT_RUN = "2021-11-01 00:00:00"
RUN_TIMES = (FIRST_RUN, CURRENT_RUN)


@dataclass
class Sources:
    """The five raw tables the warehouse reads."""

    listings: DataFrame
    area_codes: DataFrame
    census_g01: DataFrame
    census_g02: DataFrame
    suburbs: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Sources":
        return cls(
            listings=read_table(spark, root, "listing_scrapes", LISTING_SCRAPES),
            area_codes=read_table(spark, root, "area_codes", AREA_CODES),
            census_g01=read_table(spark, root, "census_g01_area"),
            census_g02=read_table(spark, root, "census_g02_area", CENSUS_G02),
            suburbs=read_table(spark, root, "suburb_area_map", SUBURB_AREA_MAP),
        )


class Warehouse:
    """Cleaned, history and gold layers of one warehouse state.

    ``run_times`` are the runs that built the listing and host history (each
    run sees the rows loaded before it, the last sees all); lookups are loaded
    once at the last run. ``store_root`` makes each history run a stored
    generation that the next run reads. ``checkpoint_layers`` stores the wide
    fact as a table under the checkpoint folder the first time it is used, like
    the warehouse's stored gold fact: outputs that read it in several branches
    then scan just the columns they need instead of recomputing the history joins. The
    layers below it stay lazy so that their independent aggregations run
    side by side in one plan.
    """

    def __init__(self, sources: Sources, run_times: Sequence[str] = RUN_TIMES, store_root: str | None = None,
                 listings_deduplicated: bool = False, checkpoint_layers: bool = False):
        self.src = sources
        self.run_times = tuple(run_times)
        self.store_root = store_root
        self.listings_deduplicated = listings_deduplicated
        self.checkpoint_layers = checkpoint_layers

    def _store(self, name: str):
        if self.store_root is None:
            return None
        gens = GenerationStore(self.src.listings.sparkSession, f"{self.store_root}/{name}")
        return lambda run_ts, df: gens.write(df)

    @property
    def current_run(self) -> str:
        return self.run_times[-1]

    # cleaned layer
    @cached_property
    def deduplicated(self) -> DataFrame:
        """One latest row per listing and scrape date: the current run's history batch."""
        if self.listings_deduplicated:
            return self.src.listings
        return clean.deduplicate_scrapes(self.src.listings, count_as=None)

    @cached_property
    def clean_listings(self) -> DataFrame:
        return clean.clean_listings(self.src.listings)

    @cached_property
    def clean_hosts(self) -> DataFrame:
        return clean.clean_hosts(self.src.listings)

    @cached_property
    def clean_reviews(self) -> DataFrame:
        return clean.clean_reviews(self.src.listings)

    @cached_property
    def clean_lga(self) -> DataFrame:
        return clean.clean_lga(self.src.area_codes)

    @cached_property
    def clean_suburbs(self) -> DataFrame:
        return clean.clean_suburbs(self.src.suburbs)

    @cached_property
    def clean_census_demographics(self) -> DataFrame:
        return clean.clean_census_demographics(self.src.census_g01)

    @cached_property
    def clean_census_economics(self) -> DataFrame:
        return clean.clean_census_economics(self.src.census_g02)

    # history layer
    def _runs(self) -> list[tuple[str, DataFrame]]:
        return history.rows_seen_by_runs(self.src.listings, self.run_times)

    def _checkpointed(self, df: DataFrame) -> DataFrame:
        if not self.checkpoint_layers:
            return df
        path = new_run_dir(df.sparkSession, "fact_listing_wide")
        write_parquet(df, path)
        return df.sparkSession.read.parquet(path)

    @cached_property
    def history_hosts(self) -> DataFrame:
        return history.history_hosts(self._runs(), store=self._store("history_hosts"))

    @cached_property
    def history_listings(self) -> DataFrame:
        # All runs share one shuffle of the scrapes, unless each is stored before the next.
        batches = []
        for ts, rows in self._runs():
            if ts == self.current_run:
                batches.append((ts, history.listing_batch(self.deduplicated, deduplicated=True)))
            elif self.store_root is None and not self.listings_deduplicated:
                seen = clean.deduplicate_scrapes(self.src.listings, count_as=None, loaded_before=ts)
                batches.append((ts, history.listing_batch(seen, deduplicated=True)))
            else:
                batches.append((ts, history.listing_batch(rows)))
        return replay_runs(batches, clean.LISTING_KEY, history.LISTING_TRACKED, "surrogate_key",
                           store=self._store("history_listings"), unique=True)

    @cached_property
    def listing_versions(self) -> DataFrame:
        """The listing history with the latest review measures of each open version. They come
        along with the last run's batch, so the fact doesn't join the scrapes again for them."""
        if self.listings_deduplicated:
            seen = [rows for _, rows in self._runs()]
        else:
            seen = [clean.deduplicate_scrapes(self.src.listings, count_as=None, loaded_before=ts)
                    for ts in self.run_times[:-1]] + [self.deduplicated]
        batches = [(ts, history.reviewed_listing_batch(rows)) for ts, rows in zip(self.run_times, seen)]
        return replay_runs(batches, clean.LISTING_KEY, history.LISTING_TRACKED, "surrogate_key", unique=True,
                           latest=REVIEW_MEASURES)

    @cached_property
    def history_lga(self) -> DataFrame:
        return history.history_lga([(self.current_run, self.clean_lga)], store=self._store("history_lga"))

    @cached_property
    def history_suburbs(self) -> DataFrame:
        return history.history_suburbs([(self.current_run, self.clean_suburbs)], store=self._store("history_suburbs"))

    # gold layer
    @cached_property
    def dim_host(self) -> DataFrame:
        return star.dim_host(self.history_hosts)

    @cached_property
    def dim_listing(self) -> DataFrame:
        return star.dim_listing(self.history_listings)

    @cached_property
    def dim_lga(self) -> DataFrame:
        return star.dim_lga(self.history_lga)

    @cached_property
    def dim_suburb(self) -> DataFrame:
        return star.dim_suburb(self.history_suburbs)

    @cached_property
    def fact_wide(self) -> DataFrame:
        """The fact with its listing, host and area attributes."""
        return self._checkpointed(star.fact_listing_wide(self.listing_versions, self.dim_host, self.dim_lga))

    @cached_property
    def fact_listing(self) -> DataFrame:
        return star.fact_listing(self.fact_wide)

    @cached_property
    def census_demographics(self) -> DataFrame:
        return star.census_keyed(self.clean_census_demographics, self.dim_lga)

    @cached_property
    def census_economics(self) -> DataFrame:
        return star.census_keyed(self.clean_census_economics, self.dim_lga)
