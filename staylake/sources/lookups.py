"""Loading the area lookup, census tables and suburb map into typed raw tables.

Columns are bound by name and lower-cased, values are cast to the declared
types, and rows that break the declared 50-character limit (or, in the census
tables, lack a well-formed ``LGA<digits>`` code) are set apart with a reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylake.functions.scalar import is_area_code
from staylake.operators.rows import lower_case_columns
from staylake.sources.schemas import AREA_CODES, CENSUS_G02, MAX_STRING_LENGTH, SUBURB_AREA_MAP


@dataclass
class LoadResult:
    table_name: str
    loaded: DataFrame
    rejected: DataFrame


def census_g01_schema(df: DataFrame) -> T.StructType:
    """Declared G01 schema: the code as text, every count as an integer, in
    the file's own column order (bound by name)."""
    fields = []
    for name in (c.lower() for c in df.columns):
        fields.append(T.StructField(name, T.StringType() if name == "lga_code_2016" else T.IntegerType()))
    return T.StructType(fields)


def enforce(df: DataFrame, schema: T.StructType, census: bool) -> tuple[DataFrame, DataFrame]:
    """(loaded rows, rejected rows with reason) of one lookup table; columns
    bind by lower-cased name, and a declared column the file lacks reads as NULL."""
    lowered = lower_case_columns(df)
    present = set(lowered.columns)
    typed = lowered.select(*[
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields])
    checks = []
    if census:
        code = F.col("lga_code_2016")
        checks.append(F.when(code.isNull(), F.lit("null_code")))
        checks.append(F.when(~is_area_code(code), F.lit("malformed_code")))
    for f in schema.fields:
        if isinstance(f.dataType, T.StringType):
            checks.append(F.when(F.length(f.name) > MAX_STRING_LENGTH, F.lit(f"too_long:{f.name}")))
    marked = typed.withColumn("_reason", F.coalesce(*checks) if checks else F.lit(None).cast("string"))
    loaded = marked.where(F.col("_reason").isNull()).drop("_reason")
    rejected = marked.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return loaded, rejected


def load_lookup_tables(area_codes: DataFrame, census_g01: DataFrame, census_g02: DataFrame,
                          suburbs: DataFrame) -> list[LoadResult]:
    specs = [
        ("area_codes", area_codes, AREA_CODES, False),
        ("census_g01_area", census_g01, census_g01_schema(census_g01), True),
        ("census_g02_area", census_g02, CENSUS_G02, True),
        ("suburb_area_map", suburbs, SUBURB_AREA_MAP, False),
    ]
    out = []
    for name, df, schema, census in specs:
        loaded, rejected = enforce(df, schema, census)
        out.append(LoadResult(name, loaded, rejected))
    return out
