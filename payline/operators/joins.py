"""Joins between sales, targets and the employee master.

The payout ledger matches NULL keys to each other (a sale and a target that
both lack a month pair up) and keeps sales of unknown employees. The strict
join of the SQL reports drops both. Neither side is deduplicated: a repeated
target or employee row repeats the fact.

No side is forced into a broadcast: Spark broadcasts a side only when its
measured size is under the threshold, and adaptive execution splits skewed
partitions of the large side otherwise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payline.sources.workspace import checkpointed


def join_null_safe(left: DataFrame, right: DataFrame, keys, how: str) -> DataFrame:
    """Equi-join on ``keys`` where NULL equals NULL; keys are kept once, from the left."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def join_targets(sales: DataFrame, targets: DataFrame) -> DataFrame:
    """Inner join of cleaned sales to every target of the same employee and month."""
    return join_null_safe(sales, targets.select("emp_id", "month", "target"), ["emp_id", "month"], "inner")


def join_targets_to_grouped(sales: DataFrame, targets: DataFrame) -> DataFrame:
    """``join_targets`` for sales that were just grouped by employee and month.

    Sales with both are joined by plain equality, for which Spark leaves them where the
    grouping has put them. The few that lack one can only match targets that do as well.
    """
    complete = F.col("emp_id").isNotNull() & F.col("month").isNotNull()
    targets = targets.select("emp_id", "month", "target")
    return (sales.where(complete).join(targets.where(complete), ["emp_id", "month"]).select(*sales.columns, "target")
            .unionByName(join_targets(sales.where(~complete), targets.where(~complete))))


def enrich_employees(facts: DataFrame, employees: DataFrame) -> DataFrame:
    """Left join to every employee row of the same id; orphans keep NULL attributes."""
    return join_null_safe(facts, employees.select("emp_id", "name", "region", "role"), ["emp_id"], "left")


def attach_employees_exact(rows: DataFrame, employees: DataFrame) -> DataFrame:
    """Left join on exact, non-NULL ids (used for rejected raw rows)."""
    emp = employees.select(F.col("emp_id").alias("_e_id"), "name", "region", "role")
    return rows.join(emp, rows["emp_id"] == emp["_e_id"], "left").drop("_e_id")


def join_strict(sales: DataFrame, targets: DataFrame, employees: DataFrame) -> DataFrame:
    """Raw sales joined to targets and employees; NULL keys and orphans vanish."""
    t = targets.select("emp_id", "month", "target")
    e = employees.select("emp_id", "name", "region", "role")
    return (sales.join(t, ["emp_id", "month"], "inner")
                 .join(e, ["emp_id"], "inner"))


def join_small_side(big: DataFrame, small: DataFrame, on, how: str = "left",
                    max_rows: int = 200_000) -> DataFrame:
    """Join a large frame to a small aggregate of it without shuffling the large one.

    The small side is materialised once with a reliable checkpoint (in the
    session's shared checkpoint folder, so it survives the loss of an
    executor and holds no executor memory) and counted. Only when its row
    count is within ``max_rows`` is it broadcast; beyond that the join
    shuffles both sides and adaptive execution splits skewed partitions of the
    large one.
    """
    small = checkpointed(small)
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
