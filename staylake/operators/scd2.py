"""Type-2 slowly changing dimension history.

``merge_versions`` applies one warehouse run to a history: versions are opened
and closed by comparing tracked columns (the "check" strategy). It is one full
outer join of the open versions with the batch on the key, so it shuffles both
sides once by key and never gathers a key's rows anywhere else.

``versions_by_date`` derives history from the data's own dates instead of run
times: consecutive dated states of a key collapse into runs of unchanged values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions.scalar import timestamp_text
from staylake.operators.rows import quote

VERSION_COLUMNS = ("scd_id", "updated_at", "valid_from", "valid_to")


def run_timestamp(run_ts: str) -> Column:
    """A run time as a TIMESTAMP_NTZ literal; always a literal so that keys
    hashed from it are the same in every action."""
    return F.lit(run_ts).cast("timestamp_ntz")


def _ts_sql(run_ts: str) -> str:
    return f"CAST('{run_ts}' AS TIMESTAMP_NTZ)"


def _scd_id_sql(key_text: str, updated_at: str) -> str:
    return f"md5(concat(CAST({key_text} AS STRING), '|', date_format({updated_at}, 'yyyy-MM-dd HH:mm:ss')))"


def scd_id(key_text: Column, updated_at: Column) -> Column:
    """MD5 of the key text, '|' and the version's update time."""
    return F.md5(F.concat(key_text.cast("string"), F.lit("|"), timestamp_text(updated_at)))


def duplicate_or_null_keys(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that a batch holds more than once or with a NULL part; a batch with
    any such key must not be applied."""
    null_part = None
    for k in keys:
        c = F.col(k).isNull()
        null_part = c if null_part is None else (null_part | c)
    counted = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return counted.where((F.col("rows") > 1) | null_part)


def assert_unique_keys(batch: DataFrame, keys: Sequence[str]) -> None:
    bad = duplicate_or_null_keys(batch, keys).limit(1).collect()
    if bad:
        raise ValueError(f"batch rejected: key {bad[0].asDict()} is NULL or occurs more than once")


def first_load(batch: DataFrame, key_text: str, run_ts: str) -> DataFrame:
    """History after loading a batch into an empty history: one open version per row."""
    ts = _ts_sql(run_ts)
    return batch.selectExpr(
        *[quote(c) for c in batch.columns],
        f"{_scd_id_sql(quote(key_text), ts)} AS scd_id",
        f"{ts} AS updated_at",
        f"{ts} AS valid_from",
        "CAST(NULL AS TIMESTAMP_NTZ) AS valid_to",
    )


def merge_versions(
    history: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    key_text: str,
    run_ts: str,
    latest: Sequence[str] = (),
) -> DataFrame:
    """Apply one run at ``run_ts`` to ``history``.

    * a key new to the history opens a version (valid_from = updated_at = run_ts);
    * an open version whose tracked columns all equal the batch row (NULL equal
      to NULL) stays as it is, even if untracked columns differ;
    * otherwise the open version is closed at run_ts and a new one opens;
    * open keys missing from the batch stay open.

    ``keys`` match batch rows to versions; ``key_text`` names the column whose
    text is hashed into ``scd_id``. The batch must hold each key once. The
    per-row logic is one SQL expression that yields one or two versions.

    ``latest`` names batch columns without a history: open versions have the batch's
    value, and NULL if their key is missing from it. In closed versions they mean nothing.
    """
    if history is None:
        return first_load(batch, key_text, run_ts)
    ts = _ts_sql(run_ts)
    data_cols = [c for c in batch.columns if c not in latest]
    closed = history.where("valid_to IS NOT NULL")
    opened = history.where("valid_to IS NULL")

    h = opened.selectExpr(*[f"{quote(c)} AS {quote('h_' + c)}" for c in data_cols + list(VERSION_COLUMNS)],
                          *[quote(k) for k in keys])
    b = batch.selectExpr(*[f"{quote(c)} AS {quote('b_' + c)}" for c in batch.columns], *[quote(k) for k in keys])
    # The join keys double as partitioning columns, so a batch that is already
    # hash-partitioned by them (after de-duplication) is not shuffled again.
    j = h.join(b, list(keys), "full")

    in_history = "h_scd_id IS NOT NULL"
    in_batch = " AND ".join(f"{quote('b_' + k)} IS NOT NULL" for k in keys)
    same = " AND ".join(f"{quote('h_' + c)} <=> {quote('b_' + c)}" for c in tracked) or "TRUE"
    changed = f"({in_history}) AND ({in_batch}) AND NOT ({same})"
    old_version = "struct(" + ", ".join(
        [f"{quote('h_' + c)} AS {quote(c)}" for c in data_cols]
        + ["h_scd_id AS scd_id", "h_updated_at AS updated_at", "h_valid_from AS valid_from",
           f"CASE WHEN {changed} THEN {ts} ELSE h_valid_to END AS valid_to"]
        + [f"{quote('b_' + c)} AS {quote(c)}" for c in latest]) + ")"
    new_version = "struct(" + ", ".join(
        [f"{quote('b_' + c)} AS {quote(c)}" for c in data_cols]
        + [f"{_scd_id_sql(quote('b_' + key_text), ts)} AS scd_id", f"{ts} AS updated_at", f"{ts} AS valid_from",
           "CAST(NULL AS TIMESTAMP_NTZ) AS valid_to"]
        + [f"{quote('b_' + c)} AS {quote(c)}" for c in latest]) + ")"
    versions = (f"CASE WHEN NOT ({in_history}) THEN array({new_version}) "
                f"WHEN {changed} THEN array({old_version}, {new_version}) ELSE array({old_version}) END")
    current = j.selectExpr(f"inline({versions})")
    kept = [c for c in current.columns if c not in latest or c in closed.columns]
    return closed.select(*kept).unionByName(current, allowMissingColumns=True).select(*current.columns)


def replay_runs(
    runs: Sequence[tuple[str, DataFrame]],
    keys: Sequence[str],
    tracked: Sequence[str],
    key_text: str,
    history: DataFrame | None = None,
    store=None,
    unique: bool = False,
    latest: Sequence[str] = (),
) -> DataFrame:
    """Apply several runs in order, each on the history the previous one left.

    A batch that holds a key twice, or a NULL key, is rejected before it changes the
    history. ``unique`` says that batches were grouped by their key and need no check.
    ``latest`` is as in ``merge_versions``.

    ``store``, when given, is called with (run_ts, history) after each run and
    returns the history as read back, so that each run reads what the previous
    run wrote.
    """
    for run_ts, batch in runs:
        if not unique:
            assert_unique_keys(batch, keys)
        history = merge_versions(history, batch, keys, tracked, key_text, run_ts, latest)
        if store is not None:
            history = store(run_ts, history)
    return history


def versions_by_date(
    states: DataFrame,
    keys: Sequence[str],
    date_col: str,
    tracked: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Collapse dated states (one row per key and date) into versions.

    A version starts at a key's first date and wherever a tracked value differs
    from the previous date's (NULL equal to NULL); valid_from is its first date
    and valid_to the next version's start, NULL for the last. The window runs
    per key over one row per date, so its size is bounded by the number of
    distinct dates rather than by the raw row count.
    """
    w = Window.partitionBy(*keys).orderBy(date_col)
    differs = F.lag(F.lit(1)).over(w).isNull()
    for c in tracked:
        differs = differs | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    marked = states.select(
        *keys, *tracked, F.col(date_col),
        differs.alias("_starts"),
        F.row_number().over(w).alias("_rn"),
        F.count(F.lit(1)).over(Window.partitionBy(*keys)).alias("_n"),
    )
    starts = marked.where("_starts")
    # Both windows partition by the key, so the second reuses the first's
    # shuffle; only version starts take part in it.
    w2 = Window.partitionBy(*keys).orderBy(date_col)
    next_rn = F.lead("_rn").over(w2)
    out = starts.select(
        *keys,
        *tracked,
        F.col(date_col).alias("valid_from"),
        F.lead(date_col).over(w2).alias("valid_to"),
        *([(F.coalesce(next_rn, F.col("_n") + 1) - F.col("_rn")).cast("int").alias(count_as)] if count_as else []),
    )
    return out
