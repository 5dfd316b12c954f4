"""Deterministic uniform draws keyed by a row's identity.

``uniform(seed, key, salt)`` is derived from ``md5(seed:key:salt)``, so a row
gets the same draw whatever the partitioning, the number of executors or a
task retry. ``rand(seed)`` has none of those properties.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(seed: int, key, salt: str) -> Column:
    """A value in [0, 1) from the first 32 bits of an md5 digest."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), k.cast("string"), F.lit(salt)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / 4294967296.0


def choice(values, seed: int, key, salt: str) -> Column:
    """One of ``values``, each with equal probability."""
    arr = F.array(*[F.lit(v) for v in values])
    idx = F.floor(uniform(seed, key, salt) * len(values)).cast("int") + 1
    return F.element_at(arr, idx)
