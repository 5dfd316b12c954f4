"""Rounding and exact money sums.

Two rounding families are needed because the payout ledger and the SQL views
round differently:

* ``round_even`` scales, rounds half to even in double arithmetic and unscales
  (``rint(x * 10^d) / 10^d``). The ledger, the summaries and the scores use it.
* ``round_half_up`` sends ties away from zero
  (``signum(x) * floor(abs(x) * 10^d + 0.5) / 10^d``), as the SQL views do.

Sums of money are taken as exact decimals and rounded once, so a total never
depends on how Spark partitioned the rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Money is summed exactly at this precision: 22 integer and 8 fractional digits
# per value; a sum widens to 38 digits.
EXACT = DecimalType(30, 8)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_even(c, digits: int) -> Column:
    """Round to ``digits`` decimals, ties to even, in double arithmetic; no -0.0."""
    scale = float(10 ** digits)
    return F.rint(_col(c) * scale) / scale + F.lit(0.0)


def round_half_up(c, digits: int) -> Column:
    """Round to ``digits`` decimals with ties away from zero, in double arithmetic."""
    x = _col(c)
    scale = float(10 ** digits)
    return F.signum(x) * F.floor(F.abs(x) * scale + 0.5) / scale + F.lit(0.0)


def exact(c) -> Column:
    """A double amount as an exact decimal (its shortest decimal form)."""
    return _col(c).cast(EXACT)


def exact_sum(c) -> Column:
    """Exact sum of a double amount; NULL when every value is NULL."""
    return F.sum(exact(c))


def money_even(total, digits: int = 2) -> Column:
    """An exact decimal total rounded half to even, as a double."""
    return F.bround(_col(total), digits).cast("double") + F.lit(0.0)


def money_half_up(total, digits: int = 2) -> Column:
    """An exact decimal total rounded half away from zero, as a double."""
    return F.round(_col(total), digits).cast("double") + F.lit(0.0)


def zero_if_null(c) -> Column:
    return F.coalesce(_col(c), F.lit(0).cast(EXACT))
