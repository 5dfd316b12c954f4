"""Cleaning filters that turn raw sales submissions into payable rows.

Order matters: keep-first runs before the amount filters, so a key whose first
submission is missing or negative is not paid even if a later one is valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampNTZType, TimestampType

SALES_KEY = ("emp_id", "month")

#: Parts that a whole table is dealt out over by key, where a task has to hold all keys of its part.
#: Parts that Spark sizes itself would be about as many as there are cores, and grow with the table.
KEY_PARTS = 400

#: Values that a hash aggregate can hold.
_FIXED_WIDTH = (NumericType, BooleanType, DateType, TimestampType, TimestampNTZType)


def dedupe_keep_first(df: DataFrame, keys=SALES_KEY, order_by: str = "row_seq") -> DataFrame:
    """Keep the first-loaded row of each key, whatever its amount.

    NULL key parts form one group. ``order_by`` must be unique and non-NULL
    (the load sequence). The first position per key is a hash aggregate with
    map-side combine, so a hot key (the house account) is cut to one value
    per task before anything moves. Numbers and times are taken along in the same
    aggregate. Rows with further columns, such as texts, are picked by a semi join on
    the unique position instead, which no key can skew and which needs one sort of
    the rows rather than the two of a ranking window. So select the columns you need first.
    """
    values = [c for c in df.columns if c not in keys and c != order_by]
    if all(isinstance(df.schema[c].dataType, _FIXED_WIDTH) for c in values):
        return (df.groupBy(*keys).agg(F.min(order_by).alias(order_by), *[F.min_by(c, order_by).alias(c) for c in values])
                  .select(*df.columns))
    firsts = df.groupBy(*keys).agg(F.min(order_by).alias(order_by)).select(order_by)
    return df.join(firsts, order_by, "left_semi")


def drop_missing(df: DataFrame, col: str = "sales") -> DataFrame:
    """Drop rows without an amount (NaN was made NULL at the input)."""
    return df.filter(F.col(col).isNotNull() & ~F.isnan(F.col(col)))


def drop_negative(df: DataFrame, col: str = "sales") -> DataFrame:
    """Keep amounts of zero and above; missing amounts go as well."""
    return df.filter((F.col(col) >= 0) & ~F.isnan(F.col(col)))


def clean_sales(sales: DataFrame, keys=SALES_KEY, order_by: str = "row_seq") -> DataFrame:
    """Keep-first per employee and month, then drop missing and negative amounts."""
    return (sales.transform(lambda d: dedupe_keep_first(d, keys, order_by))
                 .transform(drop_missing)
                 .transform(drop_negative))
