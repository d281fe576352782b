"""Column typing and missing-value predicates.

A value is *missing* when it is NULL, or NaN in a float/double column. Spark keeps NULL
and NaN apart (``avg`` over NaN is NaN, ``count`` counts NaN), so every statistic in this
library filters through :func:`present` first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOAT_TYPES = (T.FloatType, T.DoubleType)
NUMERIC_TYPES = INTEGRAL_TYPES + FLOAT_TYPES + (T.DecimalType,)


def col(name: str) -> Column:
    """Column by exact name; dots and other special characters are taken literally."""
    return F.col("`" + name.replace("`", "``") + "`")


def field_type(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def is_numeric_type(dt: T.DataType, include_bool: bool = False) -> bool:
    if include_bool and isinstance(dt, T.BooleanType):
        return True
    return isinstance(dt, NUMERIC_TYPES)


def is_float_type(dt: T.DataType) -> bool:
    return isinstance(dt, FLOAT_TYPES)


def numeric_columns(df: DataFrame, include_bool: bool = False) -> list[str]:
    """Numeric columns in schema order (integer, floating and decimal types)."""
    return [f.name for f in df.schema.fields if is_numeric_type(f.dataType, include_bool)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def missing(df: DataFrame, name: str) -> Column:
    """True when the value is NULL, or NaN in a float/double column."""
    c = col(name)
    if is_float_type(field_type(df, name)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present(df: DataFrame, name: str) -> Column:
    """True when the value is neither NULL nor NaN."""
    c = col(name)
    if is_float_type(field_type(df, name)):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def clean_value(df: DataFrame, name: str) -> Column:
    """The value with NaN turned into NULL (other values unchanged)."""
    c = col(name)
    if is_float_type(field_type(df, name)):
        return F.when(F.isnan(c), F.lit(None).cast(field_type(df, name))).otherwise(c)
    return c


def nan_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Turn NaN into NULL in float/double columns; +/-Inf and all other values are kept."""
    targets = set(columns) if columns is not None else {f.name for f in df.schema.fields}
    return df.select(
        *[clean_value(df, f.name).alias(f.name) if f.name in targets else col(f.name) for f in df.schema.fields]
    )


def _display_value(c: Column, dt: T.DataType) -> Column:
    if is_float_type(dt):
        bad = F.isnan(c) | (c == F.lit(float("inf"))) | (c == F.lit(float("-inf")))
        return F.when(bad, F.lit(None).cast(dt)).otherwise(c)
    if isinstance(dt, T.ArrayType) and (is_float_type(dt.elementType) or isinstance(dt.elementType, (T.ArrayType, T.StructType))):
        return F.transform(c, lambda e: _display_value(e, dt.elementType))
    if isinstance(dt, T.StructType) and any(is_float_type(f.dataType) or isinstance(f.dataType, (T.ArrayType, T.StructType)) for f in dt.fields):
        return F.struct(*[_display_value(c.getField(f.name), f.dataType).alias(f.name) for f in dt.fields])
    return c


def displayable(df: DataFrame, name: str) -> Column:
    """The value a chart client can show: NaN and +/-Inf become NULL in float columns,
    also inside arrays and structs."""
    return _display_value(col(name), field_type(df, name))


def require_columns(df: DataFrame, names: list[str]) -> None:
    """Raise ValueError naming every requested column that the frame lacks."""
    absent = [n for n in names if n not in df.columns]
    if absent:
        raise ValueError(f"columns not found: {', '.join(absent)}")


def require_numeric(df: DataFrame, names: list[str], include_bool: bool = False) -> None:
    require_columns(df, names)
    bad = [n for n in names if not is_numeric_type(field_type(df, n), include_bool)]
    if bad:
        raise ValueError(f"columns are not numeric: {', '.join(bad)}")
