"""Declared data checks of the warehouse tables.

A check passes when it finds no failing rows. ``not_null`` fails once per NULL
row, ``unique`` once per non-NULL value seen more than once, and
``accepted_values`` once per distinct non-NULL value outside its list. The
suite reports every check, passing or not, as (check_name, failures).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Failing rows: those whose column is NULL."""
    return df.where(F.col(col).isNull())


def null_counts(columns: Sequence[str]) -> list[Column]:
    """Aggregates that count the NULLs of each column, named ``null_<column>``."""
    return [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in columns]


def check_unique(df: DataFrame, col: str, not_null: Sequence[str] = ()) -> DataFrame:
    """Failing values: non-NULL values seen more than once, with counts.

    Columns ``not_null`` are checked in the same pass: their ``null_counts`` come with each value,
    and so do all values, NULL included, that have any.
    """
    repeated = F.col(col).isNotNull() & (F.col("count") > 1)
    if not not_null:
        return df.where(F.col(col).isNotNull()).groupBy(col).count().where(repeated)
    return _failing(df.groupBy(col), repeated, not_null)


def check_accepted_values(df: DataFrame, col: str, values: Sequence, not_null: Sequence[str] = ()) -> DataFrame:
    """Failing values: non-NULL values outside the list, with counts. Columns ``not_null`` are as
    in ``check_unique``; the NULL value then stands for all rows that pass."""
    outside = ~F.col(col).isin(*values)
    if not not_null:
        return df.where(F.col(col).isNotNull() & outside).groupBy(col).count()
    return _failing(df.groupBy(F.when(outside, F.col(col)).alias(col)), F.col(col).isNotNull(), not_null)


def _failing(groups: GroupedData, fails: Column, not_null: Sequence[str]) -> DataFrame:
    for c in not_null:
        fails = fails | (F.col(f"null_{c}") > 0)
    return groups.agg(F.count(F.lit(1)).alias("count"), *null_counts(not_null)).where(fails)


@dataclass
class Check:
    test: str
    relation: str
    column: str
    values: Sequence = ()
    where: Column | None = field(default=None, compare=False)

    @property
    def name(self) -> str:
        return f"{self.test}:{self.relation}.{self.column}"


def declared_checks() -> list[Check]:
    """The warehouse's 34 declared checks: 22 not_null, 9 unique, 3 accepted_values."""
    nn = [
        ("clean_listings", "listing_id"), ("clean_reviews", "listing_id"), ("clean_lga", "lga_code"),
        ("history_listings", "listing_id"), ("history_hosts", "host_id"), ("history_lga", "lga_code"),
        ("history_suburbs", "surrogate_key"), ("fact_listing", "listing_sk"), ("fact_listing", "host_sk"),
        ("fact_listing", "lga_sk"), ("dim_host", "host_sk"), ("dim_host", "host_id"), ("dim_host", "is_current"),
        ("dim_lga", "lga_sk"), ("dim_lga", "lga_code"), ("dim_lga", "valid_from"), ("dim_lga", "is_current"),
        ("dim_listing", "listing_sk"), ("dim_listing", "listing_id"), ("dim_suburb", "suburb_sk"),
        ("census_demographics", "lga_sk"), ("census_economics", "lga_sk"),
    ]
    uq = [
        ("clean_lga", "lga_code"), ("history_lga", "lga_code"), ("history_suburbs", "surrogate_key"),
        ("fact_listing", "listing_sk"), ("dim_lga", "lga_sk"), ("dim_listing", "listing_sk"),
        ("dim_suburb", "suburb_sk"), ("census_demographics", "lga_sk"), ("census_economics", "lga_sk"),
    ]
    checks = [Check("not_null", r, c) for r, c in nn]
    for r, c in uq:
        # Area codes are unique among open versions; closed versions keep old names.
        where = F.col("valid_to").isNull() if r == "history_lga" else None
        checks.append(Check("unique", r, c, where=where))
    checks += [
        Check("accepted_values", "fact_listing", "active_listing", (0, 1)),
        Check("accepted_values", "dim_host", "is_current", (True, False)),
        Check("accepted_values", "dim_lga", "is_current", (True, False)),
    ]
    return checks


def run_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check] | None = None) -> DataFrame:
    """Failure count of each check over the named tables, one row per check.

    The not_null checks of a relation are made while it is read for another of its checks,
    accepted_values before unique, as that has few groups. They have an aggregation of their
    own where there is no other check over all rows. Results are unioned.
    """
    checks = list(checks or declared_checks())
    out = None
    for relation in dict.fromkeys(c.relation for c in checks):
        here = [c for c in checks if c.relation == relation]
        not_null = [c for c in here if c.test == "not_null"]
        others = sorted((c for c in here if c.test != "not_null"), key=lambda c: (c.where is not None, c.test))
        if not_null and (not others or others[0].where is not None):
            others.insert(0, None)
        for check in others:
            part = _failures(tables[relation], check, not_null)
            out = part if out is None else out.unionByName(part)
            not_null = []
    return out


def _failures(df: DataFrame, check: Check | None, not_null: Sequence[Check]) -> DataFrame:
    """(check_name, failures) of one check, if any, and of the not_null checks made with it."""
    columns = list(dict.fromkeys(c.column for c in not_null))
    if check is None:
        counts = df.agg(*null_counts(columns))
    else:
        df = df if check.where is None else df.where(check.where)
        if check.test == "unique":
            failing, fails = check_unique(df, check.column, columns), F.col(check.column).isNotNull() & (F.col("count") > 1)
        else:
            failing, fails = check_accepted_values(df, check.column, check.values, columns), F.col(check.column).isNotNull()
        counts = failing.agg(F.count_if(fails).alias("failing"), *[
            F.coalesce(F.sum(f"null_{c}"), F.lit(0)).alias(f"null_{c}") for c in columns])
    named = [(c.name, f"null_{c.column}") for c in not_null] + ([(check.name, "failing")] if check else [])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.col(count).cast("bigint").alias("failures")) for name, count in named])))
