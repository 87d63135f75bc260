"""User functions of a row, for logic no built-in expression covers.

They run as Arrow-batched pandas UDFs: Spark ships column batches to Python,
the function is applied to each row of the batch, and the results return as
one Arrow array. Prefer native ``Column`` expressions wherever possible;
Catalyst cannot push these into scans or fuse them into generated code.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedyard.session import ship_code

ship_code()


def _rows(frame: pd.DataFrame):
    records = frame.astype(object).where(frame.notna(), None).to_dict("records")
    return records


def row_function(fn: Callable[[dict], object], return_type: T.DataType, columns: Sequence[str]) -> Column:
    """A column computed by ``fn(row)``, ``row`` being a dict of ``columns`` (NULL as None)."""

    @F.pandas_udf(return_type)
    def apply(batch: pd.DataFrame) -> pd.Series:
        return pd.Series([fn(r) for r in _rows(batch)], index=batch.index)

    return apply(F.struct(*columns))


def row_predicate(fn: Callable[[dict], bool], columns: Sequence[str]) -> Column:
    """A boolean column from ``fn(row)``, for use inside ``filter``."""
    return row_function(lambda r: bool(fn(r)), T.BooleanType(), columns)


def value_predicate(fn: Callable[[object], bool], column: str) -> Column:
    """A boolean column from ``fn(value)`` of a single column (for example a file name)."""

    @F.pandas_udf(T.BooleanType())
    def apply(values: pd.Series) -> pd.Series:
        return values.map(lambda v: bool(fn(None if pd.isna(v) else v))).astype(bool)

    return apply(F.col(column))
