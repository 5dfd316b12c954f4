"""Synthetic inputs at any scale, and defects planted into real ones.

Generators build an employee master of any size and twelve months of targets
and sales for it, as distributed jobs: ``spark.range`` numbers the employees
and each employee row is exploded into its months, so no step grows with one
partition or passes through the Spark driver. Every draw is keyed by the row's
identity (``payline.functions.uniform``), so the same seed gives the same rows
whatever the partitioning.

Injectors plant the defects that validation and anomaly detection must find:
spikes, negative amounts, blanked amounts and appended copies.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payline.config import DEFAULT_RULES, PayoutRules
from payline.functions import choice, uniform

# Invented name parts for generated employees.
FIRST_NAMES = ("Ada", "Bram", "Cleo", "Dario", "Esme", "Farid", "Greta", "Hugo",
               "Ines", "Jonas", "Kira", "Luca", "Mila", "Nico", "Oona", "Pavel")
LAST_NAMES = ("Arden", "Brook", "Castell", "Dunmore", "Ellery", "Fenwick", "Garrow", "Hale",
              "Ivers", "Jessop", "Kerr", "Lindqvist", "Moreau", "Norcott", "Okafor", "Pryce")


def generate_employees(spark: SparkSession, n: int, seed: int = 42,
                       rules: PayoutRules = DEFAULT_RULES, partitions: int | None = None) -> DataFrame:
    """``n`` employees ``E001`` ... with a name, a region and a role drawn uniformly."""
    ids = spark.range(1, n + 1, numPartitions=partitions) if partitions else spark.range(1, n + 1)
    k = F.col("id")
    return ids.select(
        F.format_string("E%03d", k).alias("emp_id"),
        F.concat_ws(" ", choice(FIRST_NAMES, seed, k, "first"), choice(LAST_NAMES, seed, k, "last")).alias("name"),
        choice(rules.regions, seed, k, "region").alias("region"),
        choice(rules.roles, seed, k, "role").alias("role"),
    )


def generate_employees_like(employees: DataFrame, seed: int = 42, rules: PayoutRules = DEFAULT_RULES) -> DataFrame:
    """A synthetic master with as many employees as ``employees`` has distinct ids."""
    n = employees.agg(F.countDistinct("emp_id")).first()[0]
    return generate_employees(employees.sparkSession, int(n), seed, rules)


def _band(role: Column, bands: dict, end: int) -> Column:
    lookup = F.create_map(*chain.from_iterable((F.lit(r), F.lit(float(b[end]))) for r, b in bands.items()))
    return F.try_element_at(lookup, role)


def _employee_months(employees: DataFrame, rules: PayoutRules) -> DataFrame:
    months = F.array(*[F.lit(m) for m in rules.months])
    return employees.select("emp_id", "role", F.explode(months).alias("month"))


def generate_targets(employees: DataFrame, seed: int = 42, rules: PayoutRules = DEFAULT_RULES) -> DataFrame:
    """Twelve monthly targets per employee, whole numbers in the role's [low, high)."""
    em = _employee_months(employees, rules)
    lo, hi = _band(F.col("role"), rules.target_bands, 0), _band(F.col("role"), rules.target_bands, 1)
    u = uniform(seed, F.concat_ws("|", "emp_id", "month"), "target")
    return em.select("emp_id", "month", F.floor(lo + u * (hi - lo)).cast("double").alias("target"))


def generate_sales(employees: DataFrame, seed: int = 42, rules: PayoutRules = DEFAULT_RULES) -> DataFrame:
    """Twelve monthly sales per employee, whole numbers in [0.8 low, 1.3 high),
    drawn independently of the targets."""
    em = _employee_months(employees, rules)
    lo = _band(F.col("role"), rules.target_bands, 0) * 0.8
    hi = _band(F.col("role"), rules.target_bands, 1) * 1.3
    u = uniform(seed, F.concat_ws("|", "emp_id", "month"), "sales")
    return em.select("emp_id", "month", F.floor(lo + u * (hi - lo)).cast("double").alias("sales"))


def inject_spike(sales: DataFrame, where: Column, value: float = 245_000.0, col: str = "sales") -> DataFrame:
    """Overwrite the chosen amounts with an extreme one; nothing else changes."""
    return sales.withColumn(col, F.when(where, F.lit(value)).otherwise(F.col(col)))


def inject_negative(sales: DataFrame, where: Column, value: float = -5_000.0, col: str = "sales") -> DataFrame:
    """Overwrite the chosen amounts with a negative one."""
    return sales.withColumn(col, F.when(where, F.lit(value)).otherwise(F.col(col)))


def inject_missing(sales: DataFrame, n: int = 3, seed: int = 42, col: str = "sales",
                   key: str = "sale_id", broadcast_limit: int = 100_000) -> DataFrame:
    """Blank exactly ``n`` present amounts (all of them if fewer exist).

    The rows with the smallest keyed draws are chosen, so the choice depends
    only on the seed and the row key. Finding them is a bounded top-``n``; the
    chosen keys are broadcast only while ``n`` is small.
    """
    present = F.col(col).isNotNull() & ~F.isnan(F.col(col))
    chosen = (sales.filter(present)
                   .select(F.col(key).alias("_key"), uniform(seed, F.col(key), "missing").alias("_u"))
                   .orderBy("_u", "_key").limit(n)
                   .select("_key", F.lit(True).alias("_blank")))
    side = F.broadcast(chosen) if n <= broadcast_limit else chosen
    marked = sales.join(side, sales[key] == side["_key"], "left")
    return (marked.withColumn(col, F.when(F.col("_blank"), F.lit(None).cast("double")).otherwise(F.col(col)))
                  .drop("_key", "_blank"))


def inject_duplicates(sales: DataFrame, where: Column, key: str = "sale_id") -> DataFrame:
    """Append one copy of each chosen row, with a new key above every original."""
    bounds = sales.agg(F.min(key), F.max(key)).first()
    low, high = bounds[0], bounds[1]
    if low is None:
        return sales
    copies = sales.filter(where).withColumn(key, F.col(key) - F.lit(low) + F.lit(high + 1))
    return sales.unionByName(copies)
