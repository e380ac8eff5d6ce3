"""What the trained text classifiers share: bounded training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def crc_bucket(id_column: Column, buckets: int) -> Column:
    """crc32 of the id's decimal text, modulo ``buckets``: a stable split for held-out rows."""
    return F.crc32(id_column.cast("string").cast("binary")) % buckets


def bounded_sample(labelled: DataFrame, label: str, rows_per_label: int) -> DataFrame:
    """About ``rows_per_label`` rows of each label value (all, where there are fewer).

    A row is taken by the hash of its ``doc_id``, so the sample is the same at every
    run, and the size follows from the count of each label: no group is sorted or
    gathered.
    """
    counts = labelled.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    return labelled.join(counts, label).where(draw * F.col("_n") < rows_per_label).drop("_n")
