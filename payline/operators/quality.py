"""Data-quality audits of the raw inputs, run before any cleaning.

Two families:

* validation checks (missing cells, repeated rows, negative sales, labels
  outside their domain), where a missing label counts as invalid;
* declared-constraint audits (primary key, not null, value rules, foreign
  key), where a NULL value passes a value rule.

Counts over whole tables come from a *row profile*: the distinct business rows
with their multiplicity. It is one grouped aggregate per table with map-side
combine, so even a group of copies holding a third of the table is cut to one
row per task before the shuffle, and every count (missing cells, duplicates,
rule breaks) follows from it without a second pass.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payline.config import DEFAULT_RULES, PayoutRules
from payline.functions import fixed, is_valid_month, month_number
from payline.operators.cleaning import KEY_PARTS, clean_sales, dedupe_keep_first
from payline.operators.joins import join_null_safe
from payline.sources import schemas
from payline.sources.tables import POSITION, RawTables


#: Parts that the rows of one employee id are dealt out over.
SPREAD = 32


@dataclass(frozen=True)
class Audited:
    """A raw table as validation sees it."""

    dataset: str
    frame: DataFrame
    columns: tuple
    order: str          # column giving table order


def audited_tables(t: RawTables, ordered: bool = False) -> list:
    """The three tables; ``ordered`` gives employees and targets their file position."""
    emp = t.ordered_employees() if ordered else t.employees
    tgt = t.ordered_targets() if ordered else t.targets
    return [
        Audited("employees", emp, schemas.EMPLOYEE_COLUMNS, POSITION),
        Audited("monthly_sales", t.sales, schemas.SALES_COLUMNS, "sale_id"),
        Audited("monthly_targets", tgt, schemas.TARGET_COLUMNS, POSITION),
    ]


def _missing(c: str) -> Column:
    col = F.col(c)
    if c in ("sales", "target"):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def _union_all(frames) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ------------------------------------------------------------ row profile

def row_profile(df: DataFrame, columns, order: str | None = None) -> DataFrame:
    """Distinct rows over ``columns`` (NULL equal to NULL) with their count ``_n`` and,
    given ``order``, the place ``_first`` of the first of them."""
    first = [F.min(order).alias("_first")] if order else []
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"), *first)


def _weighted(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col("_n"))), F.lit(0)).cast("long")


# ------------------------------------------------------- validation checks

def missing_cells(df: DataFrame, dataset: str, columns) -> DataFrame:
    """Missing cells of one table per column (NaN counts as missing), with the
    columns that have none left out. One narrow aggregate, no shuffle."""
    counts = df.agg(*[F.count_if(_missing(c)).cast("long").alias(c) for c in columns])
    stacked = counts.select(F.inline(F.array(*[
        F.struct(F.lit(dataset).alias("dataset"), F.lit(c).alias("column_name"),
                 F.col(c).alias("n_missing")) for c in columns])))
    return stacked.filter(F.col("n_missing") > 0)


def repeated_rows(df: DataFrame, dataset: str, columns) -> DataFrame:
    """One row: the rows of a table beyond the first among rows equal in ``columns``."""
    return (row_profile(df, columns)
            .agg(_weighted(F.lit(True)).alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
            .select(F.lit(dataset).alias("dataset"),
                    (F.col("_rows") - F.col("_distinct")).cast("long").alias("n_duplicates")))


def earliest_repeated(profile: DataFrame, n: int) -> DataFrame:
    """The ``n`` repeated groups of a row profile that start earliest.

    Only they can hold the first ``n`` repeated rows of the table: any other group
    starts after ``n`` repeated rows already seen.
    """
    return profile.where("_n > 1").orderBy("_first").limit(n).drop("_n", "_first")


def first_rows_of(df: DataFrame, groups: DataFrame, order: str, n: int) -> DataFrame:
    """The first ``n`` rows (by ``order``) that belong to one of at most ``n`` groups, with
    ``seq`` 1 ... n. The groups are broadcast, so the table itself isn't shuffled."""
    rows = join_null_safe(df, F.broadcast(groups), groups.columns, "left_semi")
    first = rows.orderBy(order).limit(n)
    return first.withColumn("seq", F.row_number().over(Window.orderBy(order)).cast("long"))


def first_repeated_rows(df: DataFrame, columns, order: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows (by ``order``) that have a twin in ``columns``, originals
    included, with ``seq`` 1 ... n."""
    return first_rows_of(df, earliest_repeated(row_profile(df, columns, order), n), order, n)


def key_violations(df: DataFrame, keys) -> DataFrame:
    """Values of ``keys`` occurring in more than one row, with their count ``n``;
    NULL key parts group together."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias("n"))
              .filter(F.col("n") > 1))


def null_profile(t: RawTables) -> DataFrame:
    """Missing cells per table and business column; only columns with some."""
    return _union_all([missing_cells(a.frame, a.dataset, a.columns) for a in audited_tables(t)])


def duplicate_counts(t: RawTables) -> DataFrame:
    """Rows beyond the first among rows equal in every business column."""
    return _union_all([repeated_rows(a.frame, a.dataset, a.columns) for a in audited_tables(t)])


def _sample_row(a: Audited) -> list[Column]:
    """Values of a row in the columns that the samples of all tables share."""
    amount = next((c for c in ("sales", "target") if c in a.columns), None)
    return [(F.col(c) if c in a.columns else F.lit(None).cast("string")).alias(c) for c in ("emp_id", "name", "region", "role", "month")] + [
        (F.col(amount) if amount else F.lit(None).cast("double")).alias("amount")]


def duplicate_sample(t: RawTables, n: int = 10) -> DataFrame:
    """The first ``n`` repeated rows of each table, originals included, in table order.

    A NaN amount counts as missing here, as in the whole report, and is shown as NULL.
    """
    return _union_all([first_repeated_rows(a.frame, a.columns, a.order, n).select(F.lit(a.dataset).alias("dataset"), "seq", *_sample_row(a))
                       for a in audited_tables(t, ordered=True)])


def sample_from_counts(t: RawTables, counts: DataFrame, n: int = 10) -> DataFrame:
    """``duplicate_sample`` from the repeated rows that ``table_counts`` has found."""
    parts = []
    for a in audited_tables(t, ordered=True):
        names = {c: "amount" if c in ("sales", "target") else c for c in a.columns}
        groups = counts.where((F.col("dataset") == a.dataset) & F.col("repeated").isNotNull()).select(
            *[F.col("repeated")[name].alias(c) for c, name in names.items()])
        parts.append(first_rows_of(a.frame, groups, a.order, n).select(F.lit(a.dataset).alias("dataset"), "seq", *_sample_row(a)))
    return _union_all(parts)


def negative_sales(sales: DataFrame) -> DataFrame:
    """Raw rows with ``sales < 0`` and both key parts present."""
    return (sales.filter((F.col("sales") < 0) & F.col("emp_id").isNotNull() & F.col("month").isNotNull())
                 .select("sale_id", "emp_id", "month", "sales"))


def _outside(c: str, domain) -> Column:
    return F.col(c).isNull() | ~F.col(c).isin(*domain)


def invalid_regions(employees: DataFrame, rules: PayoutRules = DEFAULT_RULES) -> DataFrame:
    """Employee rows whose region is missing or not exactly a valid one."""
    return employees.filter(_outside("region", rules.regions)).select(*schemas.EMPLOYEE_COLUMNS)


def invalid_roles(employees: DataFrame, rules: PayoutRules = DEFAULT_RULES) -> DataFrame:
    """Employee rows whose role is missing or not exactly a valid one."""
    return employees.filter(_outside("role", rules.roles)).select(*schemas.EMPLOYEE_COLUMNS)


def invalid_months(sales: DataFrame, rules: PayoutRules = DEFAULT_RULES) -> DataFrame:
    """Sales rows whose month is missing or not exactly Jan ... Dec."""
    return sales.filter(~is_valid_month("month", rules.months)).select("sale_id", "emp_id", "month", "sales")


def table_counts(t: RawTables, rules: PayoutRules = DEFAULT_RULES, samples: int = 0) -> DataFrame:
    """One row per table: rows, distinct rows, missing cells per column (a map)
    and rule breaks, all from a single row profile of the table.

    With ``samples``, further rows hold in ``repeated`` that many repeated rows of each
    table, those that start earliest. They come from the same profile: the plan has it
    twice, and Spark runs its exchange once. A report can materialise this small result
    and derive its summary, missing-value and duplicate sections from it.
    """
    invalid = {
        "employees": _weighted(_outside("region", rules.regions)) + _weighted(_outside("role", rules.roles)),
        "monthly_sales": (_weighted((F.col("sales") < 0) & F.col("emp_id").isNotNull() & F.col("month").isNotNull())
                          + _weighted(~is_valid_month("month", rules.months))),
        "monthly_targets": F.lit(0).cast("long"),
    }
    parts = []
    for a in audited_tables(t, ordered=samples > 0):
        missing = F.create_map(*[x for c in a.columns for x in (F.lit(c), _weighted(_missing(c)))])
        profile = row_profile(a.frame, a.columns, a.order if samples else None)
        # Both uses need the same columns of the profile, or they would not share its exchange.
        last = [F.max("_first").alias("last_new_row")] if samples else []
        parts.append(profile.agg(
            F.lit(a.dataset).alias("dataset"),
            _weighted(F.lit(True)).alias("n_rows"),
            F.count(F.lit(1)).cast("long").alias("n_distinct"),
            missing.alias("missing"),
            invalid[a.dataset].alias("n_invalid"), *last))
        if samples:
            parts.append(earliest_repeated(profile, samples).select(F.lit(a.dataset).alias("dataset"), F.struct(*_sample_row(a)).alias("repeated")))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def missing_from_counts(counts: DataFrame) -> DataFrame:
    """The missing-cell profile (as ``null_profile``) from ``table_counts``."""
    return (counts.select("dataset", F.explode("missing").alias("column_name", "n_missing"))
                  .filter(F.col("n_missing") > 0))


def duplicates_from_counts(counts: DataFrame) -> DataFrame:
    """Repeated rows per table (as ``duplicate_counts``) from ``table_counts``."""
    return counts.where("n_rows is not null").select("dataset", (F.col("n_rows") - F.col("n_distinct")).cast("long").alias("n_duplicates"))


def totals_from_counts(counts: DataFrame) -> DataFrame:
    """One row of validation totals from ``table_counts``."""
    cells = F.aggregate(F.map_values("missing"), F.lit(0).cast("long"), lambda acc, x: acc + x)
    return counts.agg(F.sum(cells).cast("long").alias("total_missing_values"),
                      F.sum(F.col("n_rows") - F.col("n_distinct")).cast("long").alias("total_duplicate_rows"),
                      F.sum("n_invalid").cast("long").alias("total_invalid_entries"))


def summary_from_totals(totals: DataFrame) -> DataFrame:
    """The totals and ``ISSUES FOUND`` if any is above zero, else ``CLEAN``."""
    issues = (F.col("total_missing_values") + F.col("total_duplicate_rows") + F.col("total_invalid_entries")) > 0
    return totals.withColumn("overall_status", F.when(issues, F.lit("ISSUES FOUND")).otherwise(F.lit("CLEAN")))


def validation_totals(t: RawTables, rules: PayoutRules = DEFAULT_RULES) -> DataFrame:
    """One row: missing cells, duplicate rows and rule breaks of all three tables.

    Each table is profiled once; every figure is a weighted count over its
    distinct rows.
    """
    return totals_from_counts(table_counts(t, rules))


def validation_summary(t: RawTables, rules: PayoutRules = DEFAULT_RULES) -> DataFrame:
    """The totals and ``ISSUES FOUND`` if any is above zero, else ``CLEAN``."""
    return summary_from_totals(validation_totals(t, rules))


def invalid_preview(t: RawTables, n: int = 5, rules: PayoutRules = DEFAULT_RULES) -> DataFrame:
    """The first ``n`` offenders of each rule with the offending value as text."""
    specs = [
        ("negative_sales", negative_sales(t.sales), "sale_id", fixed("sales", 2), True),
        ("invalid_regions", t.ordered_employees().filter(_outside("region", rules.regions)), POSITION,
         F.col("region"), False),
        ("invalid_roles", t.ordered_employees().filter(_outside("role", rules.roles)), POSITION,
         F.col("role"), False),
        ("invalid_months_sales", t.sales.filter(~is_valid_month("month", rules.months)), "sale_id",
         F.col("month"), True),
    ]
    parts = []
    for rule, rows, order, value, has_month in specs:
        first = rows.orderBy(F.col(order).asc()).limit(n)
        parts.append(first.select(
            F.lit(rule).alias("rule"),
            F.row_number().over(Window.orderBy(F.col(order).asc())).cast("long").alias("n"),
            "emp_id",
            (F.col("month") if has_month else F.lit(None).cast("string")).alias("month"),
            value.alias("value")))
    return _union_all(parts)


def validation_actions(t: RawTables, rules: PayoutRules = DEFAULT_RULES) -> DataFrame:
    """Five audit rows: each check with its count and the action taken."""
    totals = validation_totals(t, rules).withColumn("_one", F.lit(1))
    neg = negative_sales(t.sales).agg(F.count(F.lit(1)).alias("neg")).withColumn("_one", F.lit(1))
    emp = t.employees.agg(F.count_if(_outside("region", rules.regions)).alias("reg"),
                          F.count_if(_outside("role", rules.roles)).alias("rol")).withColumn("_one", F.lit(1))
    counts = totals.join(neg, "_one").join(emp, "_one")
    rows = [
        ("Missing Values", "monthly_sales", "total_missing_values", "Rows excluded from incentive calculation"),
        ("Duplicate Rows", "monthly_sales", "total_duplicate_rows", "Duplicates dropped (keep first occurrence)"),
        ("Negative Sales", "monthly_sales", "neg", "Flagged as anomaly, excluded from payout"),
        ("Invalid Regions", "employees", "reg", "Checked against: " + "/".join(rules.regions)),
        ("Invalid Roles", "employees", "rol", "Checked against: " + "/".join(rules.roles)),
    ]
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("check_name"), F.lit(d).alias("dataset"),
                 F.col(k).cast("long").alias("n"), F.lit(a).alias("action"))
        for c, d, k, a in rows])))


# ------------------------------------------------- declared-constraint audits

def primary_key_violations(t: RawTables) -> DataFrame:
    """Keys occurring in more than one row: employees by id, the monthly tables
    by (emp_id, month). The keys of all tables are dealt out over ``KEY_PARTS`` parts,
    and each task counts those of one part."""
    keys = _union_all([frame.select(F.lit(name).alias("dataset"), "emp_id", month.alias("month")) for name, frame, month in (
        ("employees", t.employees, F.lit(None).cast("string")),
        ("monthly_sales", t.sales, F.col("month")),
        ("monthly_targets", t.targets, F.col("month")))])
    return key_violations(keys.repartition(KEY_PARTS, "emp_id", "month"), ["dataset", "emp_id", "month"])


def _rule_rows(df: DataFrame, dataset: str, checks, label: str, has_sale: bool, has_month: bool) -> DataFrame:
    names = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    return (df.select(
                F.lit(dataset).alias("dataset"),
                (F.col("sale_id") if has_sale else F.lit(None).cast("long")).alias("sale_id"),
                "emp_id",
                (F.col("month") if has_month else F.lit(None).cast("string")).alias("month"),
                F.explode(names).alias(label)))


def not_null_violations(t: RawTables) -> DataFrame:
    """One row per raw row and required column that is NULL (NaN counts as NULL)."""
    emp = _rule_rows(t.employees, "employees", [(c, _missing(c)) for c in ("name", "region", "role")],
                     "column_name", False, False)
    sal = _rule_rows(t.sales, "monthly_sales", [(c, _missing(c)) for c in ("emp_id", "month")],
                     "column_name", True, True)
    tgt = _rule_rows(t.targets, "monthly_targets", [(c, _missing(c)) for c in ("emp_id", "month", "target")],
                     "column_name", False, True)
    return _union_all([emp, sal, tgt]).select("dataset", "sale_id", "emp_id", "month", "column_name")


def check_violations(t: RawTables, rules: PayoutRules = DEFAULT_RULES) -> DataFrame:
    """Rows failing a declared value rule; a NULL value passes every rule."""
    region, role = F.col("region"), F.col("role")
    emp = _rule_rows(t.employees, "employees",
                     [("region", region.isNotNull() & ~region.isin(*rules.regions)),
                      ("role", role.isNotNull() & ~role.isin(*rules.roles))], "rule", False, False)
    sal = _rule_rows(t.sales, "monthly_sales",
                     [("sales_non_negative", F.col("sales").isNotNull() & (F.col("sales") < 0))],
                     "rule", True, True)
    tgt = _rule_rows(t.targets, "monthly_targets",
                     [("target_positive", F.col("target").isNotNull() & ~(F.col("target") > 0))],
                     "rule", False, True)
    return _union_all([emp, sal, tgt]).select("dataset", "rule", "sale_id", "emp_id", "month")


def _with_unknown_employee(df: DataFrame, employees: DataFrame) -> DataFrame:
    """Rows whose id the master lacks. The ids are compared first, each once, so
    an account with many rows is one row in the comparison. The rows of an id are
    then dealt out over ``SPREAD`` parts, so no task has to sort a whole account."""
    unknown = (df.select("emp_id").where(F.col("emp_id").isNotNull()).distinct()
               .join(employees.select("emp_id"), "emp_id", "left_anti")
               .withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))))
    dealt = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(SPREAD)).cast("int"))
    return dealt.join(unknown, ["emp_id", "_part"], "left_semi").drop("_part")


def foreign_key_violations(t: RawTables) -> DataFrame:
    """Sales and target rows whose non-NULL emp_id is not in the master (exact text)."""
    sal = _with_unknown_employee(t.sales.select("sale_id", "emp_id", "month"), t.employees).select(F.lit("monthly_sales").alias("dataset"), "sale_id", "emp_id", "month")
    tgt = _with_unknown_employee(t.targets, t.employees).select(
        F.lit("monthly_targets").alias("dataset"), F.lit(None).cast("long").alias("sale_id"), "emp_id", "month")
    return sal.unionByName(tgt)


def discarded_resubmissions(sales: DataFrame) -> DataFrame:
    """Sales rows that keep-first drops, beside the row that was kept.

    Validation counts only exact copies as duplicates, so a corrected amount
    submitted later disappears from the payout unnoticed; ``amount_changed``
    marks those. The kept rows (one per key, cut per task before the shuffle)
    are joined back on the key, NULL equal to NULL; a hot key is split by
    adaptive execution or the kept side is broadcast.
    """
    kept = dedupe_keep_first(sales).select("emp_id", "month", F.col("sale_id").alias("kept_sale_id"),
                                           F.col("sales").alias("kept_sales"))
    later = join_null_safe(sales.select("sale_id", "emp_id", "month", "sales"), kept, ["emp_id", "month"], "inner")
    return (later.filter(F.col("sale_id") != F.col("kept_sale_id"))
                 .withColumn("amount_changed", ~F.col("sales").eqNullSafe(F.col("kept_sales"))))


def submission_lag(sales: DataFrame, rules: PayoutRules = DEFAULT_RULES) -> DataFrame:
    """Whole months between the end of a row's sales month and its submission.

    Month labels carry no year, so the sales month is taken as the latest one
    with that label that ended before the submission: a January figure
    submitted in February is 0 months late, one submitted in May is 3.
    Rows without a valid month label or a submission time get NULL.
    """
    n = month_number("month", rules.months)
    lag = F.pmod(F.month("submitted_at") - n - 1, F.lit(12))
    return sales.select("sale_id", "emp_id", "month", "submitted_at", "source_file",
                        F.when(n.isNotNull() & F.col("submitted_at").isNotNull(), lag).cast("long")
                         .alias("months_late"))


def sales_without_target(sales: DataFrame, targets: DataFrame, employees: DataFrame) -> DataFrame:
    """Cleaned sales that no target matches, so they vanish from the ledger.

    An anti join on (emp_id, month), NULL equal to NULL as in the ledger's own
    join, then the employee attributes (NULL for orphans).
    """
    unmatched = join_null_safe(clean_sales(sales), targets.select("emp_id", "month"), ["emp_id", "month"],
                               "left_anti")
    emp = employees.select("emp_id", "name", "region", "role")
    return join_null_safe(unmatched.select("sale_id", "emp_id", "month", "sales"), emp, ["emp_id"], "left")
