"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often ``body`` uses it.

    Without this, Spark may repeat the value for every element that a lambda visits.
    """
    return F.transform(F.array(value), body)[0]


def row_id(key: str, text: str) -> Column:
    """A hash that tells rows apart by key and text, never null, so that rows without a key can be joined."""
    return F.xxhash64(F.col(key), F.col(text))


def ascii_lower(text: Column) -> Column:
    """A text with the letters A to Z made small, and no others."""
    return F.when(text.rlike(r"[^\x00-\x7F]"), F.translate(text, ascii_uppercase, ascii_lowercase)).otherwise(F.lower(text))


def join_with_nulls(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """A join by columns of the same names in which null equals null."""
    other = {k: f"_other_{k}" for k in keys}
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(o)) for k, o in other.items()))
    return left.join(right.withColumnsRenamed(other), same, how).drop(*other.values())
