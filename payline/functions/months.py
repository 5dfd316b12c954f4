"""Month labels: the only calendar logic of the system.

Months are three-letter labels with no year. The ordinal is 1 to 12 for the
exact labels and NULL for anything else (wrong case, spaces, 'Sept', '13').
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from payline.config import MONTHS


def month_number(c, months=MONTHS) -> Column:
    """1..12 for an exact month label, NULL otherwise."""
    col = F.col(c) if isinstance(c, str) else c
    lookup = F.create_map(*chain.from_iterable((F.lit(m), F.lit(i + 1)) for i, m in enumerate(months)))
    return F.try_element_at(lookup, col)


def is_valid_month(c, months=MONTHS) -> Column:
    """True only for an exact label; NULL labels are invalid."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.isin(*months), F.lit(False))


def calendar_sort_keys(c, months=MONTHS, unknown_last: bool = True) -> list:
    """Sort keys: month number, then the raw label for labels that are not months.

    With ``unknown_last`` other labels follow December (the payout reports);
    otherwise they come first (the SQL reports). Among themselves they sort by
    code point, NULL first.
    """
    col = F.col(c) if isinstance(c, str) else c
    n = month_number(col, months)
    first = n.asc_nulls_last() if unknown_last else n.asc_nulls_first()
    return [first, col.asc_nulls_first()]
