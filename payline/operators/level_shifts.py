"""When an employee's monthly sales moved to a lastingly higher or lower level.

The months of each employee are cut into runs so that the squared differences from
each run's mean, plus a price per cut, are smallest. The price follows from how much
neighbouring months differ, so busy accounts aren't cut more often than quiet ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payline.functions import is_valid_month, month_number
from payline.operators.cleaning import clean_sales

SHORTEST = 6
PENALTY = 3.0
#: Totals this close, as a share of all squared differences, count as equal.
SAME = 1e-9


def cuts(figures: list[float], shortest: int = SHORTEST, penalty: float = PENALTY) -> tuple[int, ...]:
    """Where the runs of the best division begin, the first run left out.

    Of equally good divisions, that with fewer cuts wins, then that with earlier ones.
    """
    n = len(figures)
    if n < 2 * shortest:
        return ()
    middle = math.fsum(figures) / n
    apart = [x - middle for x in figures]
    price = penalty * math.log(n) * math.fsum((a - b) ** 2 for a, b in zip(apart, apart[1:])) / (n - 1) / 2
    sums, squares = [0.0], [0.0]
    for x in apart:
        sums.append(sums[-1] + x)
        squares.append(squares[-1] + x * x)
    close = SAME * squares[-1]
    best: list[tuple[float, tuple[int, ...]] | None] = [(-price, ())] + [None] * n
    for end in range(shortest, n + 1):
        for start in range(0, end - shortest + 1):
            if best[start] is None:
                continue
            total = best[start][0] + price + squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
            at = best[start][1] + ((start,) if start else ())
            now = best[end]
            if now is None or total < now[0] - close or (total <= now[0] + close and (len(at), at) < (len(now[1]), now[1])):
                best[end] = (total, at)
    return best[n][1]


def sales_level_shifts(sales: DataFrame, shortest: int = SHORTEST, penalty: float = PENALTY) -> DataFrame:
    """One row per shift: the first month at the new level, and the mean before and after.

    ``sales`` has ``sale_id``, ``emp_id``, ``year``, ``month`` and ``sales``. The first
    submission of each month counts; months without a valid figure or label are passed
    over. An employee has at most one figure per month, so each series stays short
    however many rows an account has.
    """
    kept = clean_sales(sales.where("emp_id is not null"), ["emp_id", "year", "month"], "sale_id").where(is_valid_month("month"))
    series = kept.groupBy("emp_id").agg(F.sort_array(F.collect_list(
        F.struct("year", month_number("month").alias("number"), "month", "sales"))).alias("months")).where(F.size("months") >= 2 * shortest)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for employee, months in zip(batch.column("emp_id").to_pylist(), batch.column("months").to_pylist()):
                figures = [m["sales"] for m in months]
                begins = (0, *cuts(figures, shortest, penalty), len(figures))
                means = [math.fsum(figures[a:b]) / (b - a) for a, b in zip(begins, begins[1:])]
                found += [{"emp_id": employee, "year": months[at]["year"], "month": months[at]["month"], "level_before": before,
                           "level_after": after} for at, before, after in zip(begins[1:], means, means[1:])]
            yield pa.RecordBatch.from_pylist(found, pa.schema([
                ("emp_id", pa.string()), ("year", pa.int64()), ("month", pa.string()), ("level_before", pa.float64()),
                ("level_after", pa.float64())]))

    return series.mapInArrow(search, "emp_id string, year long, month string, level_before double, level_after double")
