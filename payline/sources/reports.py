"""Reports as folders of JSON datasets, one per section, and reading them back.

A report is replaced as a whole (see ``payline.sources.versions``). Each section is
a folder of JSON lines with NULL fields kept as ``null``.

Sections of bounded size (summaries) are written as one file; row-level sections
are written by every task in parallel, so no report is ever assembled on the
Spark driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from payline.sources.versions import new_version, newest_version, publish


def _write_section(name: str, df: DataFrame, base: str, bounded) -> DataFrame:
    out = df.coalesce(1) if name in bounded else df
    out.write.option("ignoreNullFields", "false").json(f"{base}/{name}")
    return df.sparkSession.read.schema(df.schema).json(f"{base}/{name}")


def write_report(sections: dict, path: str, bounded=()) -> dict:
    """Write every section of a report, then publish them together.

    Independent sections are written as concurrent Spark jobs, so a report of
    many small sections costs about one job's latency rather than one per
    section. A section may instead be given as a function of the sections
    written before it (for example a summary of a stored list); it then reads
    those back instead of recomputing them. Returns the sections as stored.
    """
    base = new_version(path)
    stored: dict = {}
    ready = {k: v for k, v in sections.items() if not callable(v)}
    later = {k: v for k, v in sections.items() if callable(v)}
    if ready:
        with ThreadPoolExecutor(max_workers=min(8, len(ready))) as pool:
            futures = {k: pool.submit(_write_section, k, v, base, bounded) for k, v in ready.items()}
            stored.update({k: f.result() for k, f in futures.items()})
    for name, make in later.items():
        stored[name] = _write_section(name, make(stored), base, bounded)
    if stored:
        spark = next(iter(stored.values())).sparkSession
        publish(spark, base, {name: stored[name].schema for name in sections})
    return {name: stored[name] for name in sections}


def read_report(spark: SparkSession, path: str) -> dict:
    """Every section of the newest published report as a DataFrame with its declared schema."""
    folder, schemas = newest_version(spark, path)
    return {name: spark.read.schema(schema).json(f"{folder}/{name}") for name, schema in schemas.items()}
