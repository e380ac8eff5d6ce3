"""Taking wrongly delivered files back out of the stored listing tables."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.plans.clean import LISTING_KEY, deduplicate_scrapes
from staylake.sources.tables import write_parquet


def withdraw_files(raw: DataFrame, endings: tuple[str, ...], folder: str) -> DataFrame:
    """Withdraws all rows whose ``source_file`` has one of ``endings``.

    Writes three tables to ``folder``: ``listing_scrapes`` (the rows that remain),
    ``withdrawn`` (the others) and ``deduplicated`` (the latest version of each listing
    and date among the rows that remain). Returns the keys that lost their version, with
    the version that took its place, if any.
    """
    spark = raw.sparkSession
    withdrawn = F.coalesce(reduce(or_, [F.col("source_file").endswith(e) for e in endings]), F.lit(False))

    def stored(rows: DataFrame, name: str) -> DataFrame:
        write_parquet(rows, f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    remaining = stored(raw.where(~withdrawn), "listing_scrapes")
    stored(raw.where(withdrawn), "withdrawn")
    after = stored(deduplicate_scrapes(remaining, None), "deduplicated").select(
        *LISTING_KEY, F.col("price").alias("price_after"), F.col("source_file").alias("restored_file"), F.lit(True).alias("found"))
    before = deduplicate_scrapes(raw, None).where(withdrawn).select(
        *LISTING_KEY, F.col("source_file").alias("withdrawn_file"), F.col("price").alias("price_before"))
    return before.join(after, LISTING_KEY, "left").select(
        *LISTING_KEY, "withdrawn_file", F.when(F.col("found"), "restored").otherwise("removed").alias("outcome"),
        "price_before", "price_after", "restored_file")
