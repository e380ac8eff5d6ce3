"""Column expressions shared by every layer of the warehouse.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so it
stays inside whole-stage code generation; nothing evaluates Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands in for a NULL part when a surrogate key is hashed.
NULL_KEY_TEXT = "_dbt_utils_surrogate_key_null_"

# Decimal type wide enough for any bigint sum, used so that ratios and means
# are computed exactly and rounded once.
EXACT = "decimal(20,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_key_text(c: Column | str) -> Column:
    """Render a value as the text a surrogate key hashes.

    Dates print as YYYY-MM-DD and timestamps as YYYY-MM-DD HH:MM:SS; other
    values use their plain string form.
    """
    c = _col(c)
    return c.cast("string")


def timestamp_text(c: Column | str) -> Column:
    return F.date_format(_col(c), "yyyy-MM-dd HH:mm:ss")


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the parts joined by '-', NULL parts replaced by a marker."""
    if all(isinstance(c, str) for c in cols):
        return F.expr(surrogate_key_sql(*cols))
    parts = [F.coalesce(as_key_text(c), F.lit(NULL_KEY_TEXT)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def surrogate_key_sql(*names: str) -> str:
    parts = ", ".join(f"coalesce(CAST(`{n}` AS STRING), '{NULL_KEY_TEXT}')" for n in names)
    return f"md5(concat_ws('-', {parts}))"


def parse_code(c: Column | str, prefix: str = "LGA") -> Column:
    """Turn a prefixed area code such as 'LGA10050' into the integer 10050.

    Anything other than the prefix followed by digits raises at run time, so a
    malformed census file fails the job instead of producing NULL codes.
    """
    c = _col(c)
    digits = F.regexp_extract(c, rf"^{prefix}([0-9]+)$", 1)
    return (
        F.when(c.isNull(), F.lit(None).cast("int"))
        .when(digits != "", digits.cast("int"))
        .otherwise(F.raise_error(F.concat(F.lit("malformed area code: "), c)).cast("int"))
    )


def is_area_code(c: Column | str, prefix: str = "LGA") -> Column:
    return _col(c).rlike(rf"^{prefix}[0-9]+$")


def title_case(c: Column | str) -> Column:
    """Lower-case a value, then upper-case every letter that starts it or follows
    a character that is neither a letter nor a digit (KU-RING-GAI -> Ku-Ring-Gai)."""
    pieces = F.split(F.lower(_col(c)), r"(?<=[^\p{L}\p{Nd}])", -1)
    capped = F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30)))
    return F.array_join(capped, "")


def month_bucket(c: Column | str) -> Column:
    """First day of the date's month, as a DATE."""
    return F.trunc(_col(c), "month")


def exact(c: Column | str) -> Column:
    return _col(c).cast(EXACT)


def exact_ratio(num: Column | str, den: Column | str, places: int = 2) -> Column:
    """num / den computed in decimal, rounded half away from zero; NULL when den is 0 or NULL."""
    q = F.try_divide(exact(num), F.nullif(exact(den), F.lit(0).cast(EXACT)))
    return F.round(q, places).cast("double")


def percent(part: Column | str, whole: Column | str, places: int = 2) -> Column:
    """100 * part / whole, exact and rounded half away from zero."""
    return exact_ratio(_col(part) * F.lit(100), whole, places)


def integer_divide(a: Column | str, b: Column | str) -> Column:
    """Integer division truncated toward zero, as SQL does on two integers;
    NULL when either side is NULL or b is 0."""
    a, b = _col(a), _col(b)
    return F.when(b != 0, (exact(a) / exact(b)).cast("bigint"))


def is_active(has_availability: Column | str = "has_availability") -> Column:
    """1 when the listing was open for booking, else 0 (NULL counts as closed)."""
    return F.when(_col(has_availability), F.lit(1)).otherwise(F.lit(0))


def stay_estimate(has_availability: Column | str = "has_availability",
                  availability_30: Column | str = "availability_30") -> Column:
    """Booked nights among the next 30: 30 - free nights, only for active rows."""
    return F.when(_col(has_availability), F.lit(30) - _col(availability_30)).cast("int")


def revenue_estimate(has_availability: Column | str = "has_availability",
                     availability_30: Column | str = "availability_30",
                     price: Column | str = "price") -> Column:
    """Estimated monthly revenue: stays times nightly price, active rows only."""
    stays = stay_estimate(has_availability, availability_30)
    return (stays.cast("bigint") * _col(price).cast("bigint"))


def binned_mean(bands: Iterable[tuple[str, str]], total: Column | str, places: int = 1) -> Column:
    """Weighted mean of band midpoints: sum(count * midpoint) / total, exact, rounded."""
    weighted = None
    for column, midpoint in bands:
        term = F.col(column).cast("decimal(20,1)") * F.lit(midpoint).cast("decimal(5,1)")
        weighted = term if weighted is None else weighted + term
    q = F.try_divide(weighted, F.nullif(_col(total).cast("decimal(20,0)"), F.lit(0).cast("decimal(20,0)")))
    return F.round(q, places)


# The same arithmetic as SQL text, for wide projections that are cheaper to
# build as one expression string than as many Column calls.

def exact_ratio_sql(num: str, den: str, places: int = 2) -> str:
    return (f"CAST(round(try_divide(CAST({num} AS {EXACT}), nullif(CAST({den} AS {EXACT}), 0)), {places})"
            f" AS double)")


def percent_sql(part: str, whole: str, places: int = 2) -> str:
    return exact_ratio_sql(f"({part}) * 100", whole, places)


def integer_divide_sql(a: str, b: str) -> str:
    return f"CASE WHEN ({b}) != 0 THEN CAST(CAST({a} AS {EXACT}) / CAST({b} AS {EXACT}) AS bigint) END"
