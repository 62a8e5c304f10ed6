"""Strict casts: a value that does not fit its target type fails the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INT_RANGE = (-(2**31), 2**31 - 1)


def nan_to_null(c) -> Column:
    """NaN becomes NULL; other doubles pass through."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def _fail(name: str, c: Column, target: str) -> Column:
    return F.raise_error(
        F.concat(
            F.lit(f"value does not fit {target} in column {name}: "),
            F.coalesce(c.cast("string"), F.lit("NULL")),
        )
    )


def strict_cast(c: Column, source: T.DataType, target: T.DataType, name: str) -> Column:
    """Cast ``c`` from ``source`` to ``target`` and fail the job on any value
    that does not fit, whatever the session's ANSI setting.

    Whole-number narrowing is range checked; doubles keep their value with NaN
    turned into NULL; doubles become integers only when they are whole.
    Everything else goes through an ordinary cast.
    """
    if source == target:
        return nan_to_null(c) if isinstance(target, T.DoubleType) else c
    if isinstance(target, T.IntegerType) and isinstance(source, (T.LongType, T.ShortType, T.ByteType)):
        lo, hi = _INT_RANGE
        ok = c.isNull() | c.between(F.lit(lo), F.lit(hi))
        return F.when(ok, c.cast("int")).otherwise(_fail(name, c, "int"))
    if isinstance(target, (T.IntegerType, T.LongType)) and isinstance(source, (T.DoubleType, T.FloatType)):
        lo, hi = _INT_RANGE if isinstance(target, T.IntegerType) else (-(2**63), 2**63 - 1024)
        ok = c.isNull() | ((c == F.floor(c)) & c.between(F.lit(float(lo)), F.lit(float(hi))))
        return F.when(ok, c.cast(target)).otherwise(_fail(name, c, target.simpleString()))
    if isinstance(target, T.DoubleType):
        return nan_to_null(c.cast("double"))
    if isinstance(target, T.StringType):
        return c.cast("string")
    if isinstance(target, (T.IntegerType, T.LongType)) and isinstance(source, T.StringType):
        # Text integers must read as whole numbers; anything else fails.
        parsed = c.cast("decimal(38,0)")
        lo, hi = _INT_RANGE if isinstance(target, T.IntegerType) else (-(2**63), 2**63 - 1)
        ok = c.isNull() | parsed.between(F.lit(lo), F.lit(hi))
        return F.when(ok, parsed.cast(target)).otherwise(_fail(name, c, target.simpleString()))
    return c.cast(target)
