"""Running validation counts over files that arrive one by one."""

from pyspark.sql import functions as F

from payline.sources import schemas
from payline.streaming import quality


def test_rows_repeated_in_later_files_are_counted_once(spark, tmp_path):
    inbox, out, checkpoint = (str(tmp_path / name) for name in ("inbox", "out", "checkpoint"))
    files = [[("E1", "Jan", 10.0), ("E1", "Jan", 10.0), (None, "Jan", None)], [("E1", "Jan", 10.0), ("E2", "feb", -5.0)],
             [(None, "Jan", None), ("E2", "feb", -5.0), ("E3", "Mar", float("nan"))], [("E1", "Jan", 10.0)]]
    seen = []
    for k, rows in enumerate(files):
        sales = spark.createDataFrame([(10 * k + i, *row) for i, row in enumerate(rows)], "sale_id long, emp_id string, month string, sales double")
        (sales.withColumn("submitted_at", F.lit(None).cast("timestamp_ntz")).withColumn("source_file", F.lit(f"{k}.csv"))
         .coalesce(1).write.mode("append").parquet(inbox))
        if k == 0:
            continue  # the first run finds two files
        seen += files[k] if k > 1 else files[0] + files[1]
        quality.track_validation_counts(spark, inbox, out, checkpoint, files_per_batch=1)
        found = quality.validation_counts(spark, out).first()
        known = {tuple(None if x != x else x for x in row) for row in seen}
        assert (found.n_rows, found.n_duplicates) == (len(seen), len(seen) - len(known))
    assert (found.n_missing, found.n_negative, found.n_invalid_months) == (5, 2, 2)
    assert set(schemas.SALES_COLUMNS) == {"emp_id", "month", "sales"}
