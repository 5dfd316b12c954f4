"""Replacing a stored table, or a set of tables, as a whole.

Each writing goes to a folder of its own, ``<path>/versions/<id>/``. Once it is
complete, one line in ``<path>/published/`` names it together with the schema of each
part, so reading never infers types. Readers take the newest published version: a
writing that stops halfway changes nothing, and one that has been read from stays
readable. Older versions stay until the owner of the folder removes them.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_PUBLISHED = "published_at long, version string, sections array<struct<section: string, schema: string>>"


def new_version(path: str) -> str:
    """A new folder for the parts of the next version of ``path``."""
    return f"{path.rstrip('/')}/versions/{uuid.uuid4().hex}"


def publish(spark: SparkSession, folder: str, schemas: dict[str, StructType]) -> None:
    """Make the version in ``folder`` the one that readers get."""
    path, version = folder.rsplit("/versions/", 1)
    line = (time.time_ns(), version, [(name, schema.json()) for name, schema in schemas.items()])
    spark.createDataFrame([line], _PUBLISHED).coalesce(1).write.mode("append").json(f"{path}/published")


def published_versions(spark: SparkSession, path: str) -> list[tuple[str, dict[str, StructType]]]:
    """Folder and schemas of each published version of ``path``, oldest first."""
    base = path.rstrip("/")
    lines = spark.read.schema(_PUBLISHED).json(f"{base}/published").orderBy("published_at").collect()
    return [(f"{base}/versions/{line.version}", {x.section: StructType.fromJson(json.loads(x.schema)) for x in line.sections})
            for line in lines]


def newest_version(spark: SparkSession, path: str) -> tuple[str, dict[str, StructType]]:
    """Folder and schemas of the newest published version of ``path``."""
    return published_versions(spark, path)[-1]


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as the new contents of the table at ``path``; return it as stored."""
    folder = new_version(path)
    df.write.parquet(f"{folder}/rows")
    publish(df.sparkSession, folder, {"rows": df.schema})
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest contents of a table that ``replace_table`` wrote."""
    folder, schemas = newest_version(spark, path)
    return spark.read.schema(schemas["rows"]).parquet(f"{folder}/rows")
