"""The input tables, from a folder of Parquet files or from the catalog, and
tables that jobs and streams have written."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from emberline.session import fresh_path

CATALOG_PREFIX = "catalog:"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``tables_dir``.

    ``tables_dir`` is either a folder holding ``<name>.parquet`` (a file or a
    folder of parts), or ``catalog:`` / ``catalog:<database>`` to read the
    session catalog's table or view of that name. Scans receive pushed-down
    filters and read only the columns a plan uses, so callers select and
    filter after loading.
    """
    if tables_dir.startswith(CATALOG_PREFIX):
        database = tables_dir[len(CATALOG_PREFIX):].strip()
        return spark.table(f"{database}.{name}" if database else name)
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on any storage that Spark can read."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def read_written(spark: SparkSession, path: str, schema: str, folders: Sequence[str] | None = None) -> DataFrame:
    """The Parquet table that a job keeps at ``path``; empty if nothing has been
    written yet. With ``folders`` (partitions, relative to ``path``) only those that
    exist are listed and read, however many others there are."""
    wanted = [path] if folders is None else [os.path.join(path, f) for f in folders]
    found = [p for p in wanted if path_exists(spark, p)]
    if not found:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*found)


class WorkingTables:
    """Intermediate tables of a computation, for a ``with`` block.

    They are compressed Parquet on shared storage and go when the block ends, or
    earlier by ``drop``. Inside the block Spark also removes the shuffle files of a
    query as soon as it is done. So the disk that a computation of many steps takes
    is that of its largest step, not the sum of all.
    """

    SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

    def __init__(self, spark: SparkSession):
        self.spark, self.kept = spark, []

    def __enter__(self) -> WorkingTables:
        self.before = self.spark.conf.get(self.SETTING, "false")
        self.spark.conf.set(self.SETTING, "true")
        return self

    def __exit__(self, *error) -> None:
        self.spark.conf.set(self.SETTING, self.before)
        self.drop(*(table for table, _ in self.kept))

    def keep(self, df: DataFrame) -> DataFrame:
        """``df`` computed once and read from storage from then on."""
        path = fresh_path(self.spark, "working")
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self.kept.append((table, path))
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Remove tables that ``keep`` returned and no later step reads."""
        for path in [p for t, p in self.kept if any(t is x for x in tables)]:
            found = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            found.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(found, True)
        self.kept = [(t, p) for t, p in self.kept if not any(t is x for x in tables)]
