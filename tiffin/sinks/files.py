"""Writers that never leave a reader looking at a partial table.

A table is stored as immutable versions under a table folder, plus a
``_commits`` folder that Spark appends one tiny record to per commit.  A
writer fills a new version folder completely and only then appends the commit
record naming it; a reader takes the newest commit.  So a reader sees either
the old table or the new one, never a half-written one, on any file system
where a finished file appears at once.

Per-batch writers overwrite one ``batch_id=N`` folder, so writing a batch
again replaces it instead of adding to it.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.session import join_path

COMMITS = "_commits"


def commit_version(spark: SparkSession, table_dir: str, df: DataFrame, **write_options: str) -> str:
    """Write ``df`` as a new version of the table and make it the current one."""
    version = f"v-{datetime.now(timezone.utc).strftime('%Y%m%d%H%M%S%f')}-{uuid.uuid4().hex[:8]}"
    target = join_path(table_dir, version)
    writer = df.write.mode("errorifexists")
    for k, v in write_options.items():
        writer = writer.option(k, v)
    writer.parquet(target)
    record = spark.createDataFrame([(version,)], "version string").select(
        "version", F.current_timestamp().alias("committed_at")
    )
    record.coalesce(1).write.mode("append").json(join_path(table_dir, COMMITS))
    return target


def current_version(spark: SparkSession, table_dir: str) -> str:
    """Folder of the newest committed version of a table."""
    commits = spark.read.schema("version string, committed_at timestamp").json(join_path(table_dir, COMMITS))
    latest = commits.orderBy(F.desc("committed_at"), F.desc("version")).first()
    if latest is None:
        raise FileNotFoundError(f"no committed version in {table_dir}")
    return join_path(table_dir, latest["version"])


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(current_version(spark, table_dir))


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> str:
    """Store one micro-batch under its own folder, replacing any earlier write of it."""
    target = join_path(table_dir, f"batch_id={batch_id}")
    df.write.mode("overwrite").parquet(target)
    return target
