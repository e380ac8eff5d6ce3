"""Aggregate metrics that Spark has no single built-in for, written as plain
aggregate expressions so they combine partially like any sum or count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pearson_exact(df: DataFrame, x: str, y: str, places: int = 2) -> DataFrame:
    """Pearson correlation from a count and five exact decimal sums:

        (n Sxy - Sx Sy) / (sqrt(n Sxx - Sx^2) * sqrt(n Syy - Sy^2))

    ``n`` counts every row, even those with a NULL x or y; each sum skips NULL
    terms. The result is rounded half away from zero and is NULL when either
    root's argument is not positive. ``x`` and ``y`` must be decimal columns.
    """
    sums = df.agg(
        F.count(F.lit(1)).cast("decimal(20,0)").alias("n"),
        F.sum(x).alias("sx"), F.sum(y).alias("sy"),
        F.sum(F.col(x) * F.col(y)).alias("sxy"),
        F.sum(F.col(x) * F.col(x)).alias("sxx"),
        F.sum(F.col(y) * F.col(y)).alias("syy"),
    )
    num = F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")
    dx = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    dy = F.col("n") * F.col("syy") - F.col("sy") * F.col("sy")
    coef = F.when((dx > 0) & (dy > 0),
                  F.round(num.cast("double") / (F.sqrt(dx.cast("double")) * F.sqrt(dy.cast("double"))), places))
    return sums.select(coef.alias("correlation_coefficient"))


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation of two double columns over rows where both are set;
    NULL for fewer than two rows or when either column is constant."""
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    n = F.count(xs)
    sx, sy = F.sum(xs), F.sum(ys)
    sxx, syy, sxy = F.sum(xs * xs), F.sum(ys * ys), F.sum(xs * ys)
    varies = (F.min(xs) < F.max(xs)) & (F.min(ys) < F.max(ys))
    return F.when((n >= 2) & varies,
                  (n * sxy - sx * sy) / F.sqrt((n * sxx - sx * sx) * (n * syy - sy * sy)))
