"""Row-level relational building blocks: picking the newest row per key,
ranking, filling defaults and period-over-period change.

The "newest row per key" pattern is an aggregate of ``max(struct(...))`` rather
than a ``row_number`` window: the aggregate combines partially on the map side,
so a key that holds a large share of all rows (one property manager with a
tenth of the listings, say) never lands whole in a single task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """A column name as a quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_term(term: str) -> str:
    """A plain column name quoted; any other SQL expression kept as written."""
    return quote(term) if term.replace("_", "").isalnum() else term


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count_as: str | None = None,
    among: str | None = None,
) -> DataFrame:
    """Keep, for every key, the row greatest by ``order`` and then by all other
    columns in table order (NULL lowest, strings by code point, false < true).

    ``order`` holds column names or SQL expressions, such as
    ``scraped_date IS NULL`` to make a missing date count as newest. The
    result keeps the input's columns and order; ``count_as`` adds the number
    of input rows of the key. ``among`` is an SQL condition on the rows that take
    part; it is checked while aggregating, so that results for several conditions can
    share one shuffle of ``df``. Each column travels once, in its place in the
    ordering. The expressions are built as SQL text so a wide row costs one
    call into the JVM rather than one per field.
    """
    keys = list(keys)
    order = list(dict.fromkeys(order))
    rest = [c for c in df.columns if c not in keys and c not in order]
    fields = [f"{sql_term(o)} AS {quote(o) if o in df.columns else f'_o{i}'}" for i, o in enumerate(order)]
    fields += [f"{quote(c)} AS {quote(c)}" for c in rest]
    taking_part = f" FILTER (WHERE {among})" if among else ""
    aggs = [F.expr(f"max(struct({', '.join(fields)})){taking_part}").alias("_latest")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    if among:
        out = out.where("_latest IS NOT NULL")
    cols = [quote(c) if c in keys else f"_latest.{quote(c)} AS {quote(c)}" for c in df.columns]
    return out.selectExpr(*cols, *([quote(count_as)] if count_as else []))


def best_per_group(df: DataFrame, keys: Sequence[str], score: Column, nulls_first: bool = True) -> DataFrame:
    """Keep every row tied for first place by ``score`` descending within its group.

    Computed as a group maximum joined back, which combines partially per
    partition instead of sorting a whole group in one task.
    """
    s = "_score"
    scored = df.withColumn(s, score)
    if nulls_first:
        best = scored.groupBy(*keys).agg(
            F.max(F.col(s).isNull().cast("int")).alias("_has_null"), F.max(s).alias("_best"))
        joined = scored.join(best, list(keys), "inner")
        keep = F.when(F.col("_has_null") == 1, F.col(s).isNull()).otherwise(F.col(s) == F.col("_best"))
    else:
        best = scored.groupBy(*keys).agg(F.max(s).alias("_best"))
        joined = scored.join(best, list(keys), "inner")
        keep = F.col(s).eqNullSafe(F.col("_best"))
    return joined.where(keep).drop(s, "_best", "_has_null")


def select_except(df: DataFrame, exclude: Iterable[str]) -> DataFrame:
    """All columns but the excluded ones, in table order; unknown names are ignored."""
    drop = set(exclude)
    return df.select(*[c for c in df.columns if c not in drop])


def lower_case_columns(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f"`{c}`").alias(c.lower()) for c in df.columns])


def sql_literal(value: object) -> str:
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(value)


def fill_blank(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Replace NULL or exactly '' (no trimming) by a per-column default."""
    return df.selectExpr(*[
        f"coalesce(nullif({quote(c)}, ''), {sql_literal(defaults[c])}) AS {quote(c)}" if c in defaults else quote(c)
        for c in df.columns
    ])


def fill_null(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL by a per-column default, keeping the column type."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return df.selectExpr(*[
        f"coalesce({quote(c)}, CAST({sql_literal(defaults[c])} AS {types[c]})) AS {quote(c)}" if c in defaults
        else quote(c)
        for c in df.columns
    ])


def top_k(df: DataFrame, score: Column, k: int, tie_keys: Sequence[str], nulls_first: bool = True) -> DataFrame:
    """The k rows with the highest score; ties at the limit go to the smallest keys."""
    order = score.desc_nulls_first() if nulls_first else score.desc_nulls_last()
    return df.orderBy(order, *[F.col(c).asc_nulls_last() for c in tie_keys]).limit(k)


def bottom_k(df: DataFrame, score: Column, k: int, tie_keys: Sequence[str], nulls_last: bool = True) -> DataFrame:
    """The k rows with the lowest score; ties at the limit go to the smallest keys."""
    order = score.asc_nulls_last() if nulls_last else score.asc_nulls_first()
    return df.orderBy(order, *[F.col(c).asc_nulls_last() for c in tie_keys]).limit(k)


def previous_in_group(value: Column | str, partition: Sequence[str], order: Column | str) -> Column:
    """Value of the previous row present in the group (gaps are skipped)."""
    w = Window.partitionBy(*partition).orderBy(order)
    return F.lag(value).over(w)
