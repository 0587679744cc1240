"""Truthiness of values, as a data-quality check judges them.

A value is truthy when it is not null and: a number is not 0 (negatives and
NaN pass); a string or binary is not empty (' ', '0' and 'false' pass); a
boolean is true; an array or map is not empty. Dates, timestamps and structs
pass whenever they are not null. Strings are never cast to booleans or
numbers, so '0' stays truthy and 'abc' never raises.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def truthy(col: Column, dtype: T.DataType) -> Column:
    """Null-safe truthiness of one column of type ``dtype``; never null."""
    if isinstance(dtype, T.BooleanType):
        test = col
    elif isinstance(dtype, T.NumericType):
        test = col != F.lit(0)
    elif isinstance(dtype, (T.StringType, T.BinaryType)):
        test = F.length(col) > 0
    elif isinstance(dtype, (T.ArrayType, T.MapType)):
        test = F.size(col) > 0
    elif isinstance(dtype, T.NullType):
        test = F.lit(False)
    else:
        test = col.isNotNull()
    return F.coalesce(test & col.isNotNull(), F.lit(False))


def all_truthy(schema: T.StructType, prefix: str | None = None) -> Column:
    """True exactly when every column of ``schema`` is truthy."""
    tests = [
        truthy(F.col(f"`{prefix}`.`{f.name}`" if prefix else f"`{f.name}`"), f.dataType)
        for f in schema.fields
    ]
    if not tests:
        return F.lit(True)
    return reduce(lambda a, b: a & b, tests)
