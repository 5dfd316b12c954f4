"""Number-to-text formats used in anomaly messages and export labels.

All of them run inside the JVM (``format_number`` is Java's DecimalFormat,
which rounds the exact binary value half to even, as Python's ``format`` does).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fixed(c, decimals: int) -> Column:
    """Exactly ``decimals`` decimals, no thousands separator, leading minus."""
    pattern = "0." + "0" * decimals if decimals > 0 else "0"
    return F.call_function("format_number", _col(c) + F.lit(0.0), F.lit(pattern))


def grouped_whole(c) -> Column:
    """Rounded to a whole number, ties to even, with commas between thousands."""
    return F.format_number(_col(c) + F.lit(0.0), 0)


def money_label(c) -> Column:
    """'$' and the amount rounded half away from zero, with commas: '$-1,234'."""
    whole = F.round(_col(c), 0) + F.lit(0.0)
    return F.concat(F.lit("$"), F.format_number(whole, 0))


def compact_money_label(c) -> Column:
    """'$1.2M', '$3.4K' or the plain money label below a thousand; ties go up."""
    v = _col(c)
    millions = F.concat(F.lit("$"), fixed(F.round(v / 1_000_000.0, 1), 1), F.lit("M"))
    thousands = F.concat(F.lit("$"), fixed(F.round(v / 1_000.0, 1), 1), F.lit("K"))
    return (F.when(F.abs(v) >= 1_000_000, millions)
             .when(F.abs(v) >= 1_000, thousands)
             .otherwise(money_label(v)))


def signed_money_label(c) -> Column:
    """'+$1,234' for zero and above, '$-1,234' below."""
    v = _col(c)
    return F.when(v >= 0, F.concat(F.lit("+"), money_label(v))).otherwise(money_label(v))


def percent_label(c, decimals: int = 1, missing: str = "–") -> Column:
    """'+7.4%' for zero and above, '-7.4%' below, an en dash when NULL."""
    v = _col(c) + F.lit(0.0)
    body = F.concat(fixed(v, decimals), F.lit("%"))
    return (F.when(v.isNull(), F.lit(missing))
             .when(v >= 0, F.concat(F.lit("+"), body))
             .otherwise(body))
