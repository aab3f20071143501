"""Lake and warehouse tables.

A :class:`Lake` binds a session to one folder of landed feeds and to the folder
where the jobs publish their tables. Published tables are Parquet, replaced on
every run. Tables that are merged into (current balances, published records)
are kept as numbered versions so that a merge never reads and overwrites the
same files, and rerunning a step rewrites only its own version.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.sources.feeds import read_feed

OUTPUT_DIR_CONF = "ledgerlake.output.dir"
VERSION_PREFIX = "_v="


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    When the session names none (a local run), one is set under the warehouse folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def unescape_path_name(name: str) -> str:
    """A partition value from its folder name (Spark escapes special characters as %XX)."""
    from urllib.parse import unquote

    return unquote(name)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on any Hadoop file system."""
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder (empty if it does not exist)."""
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def _version_numbers(spark: SparkSession, path: str) -> list[int]:
    return sorted(
        int(name[len(VERSION_PREFIX):]) for name in list_children(spark, path) if name.startswith(VERSION_PREFIX)
    )


def _committed(spark: SparkSession, path: str, version: int) -> bool:
    return path_exists(spark, f"{path}/{VERSION_PREFIX}{version}/_SUCCESS")


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Versions of a versioned table whose write completed (a ``_SUCCESS`` marker exists)."""
    return [v for v in _version_numbers(spark, path) if _committed(spark, path, v)]


def latest_version(spark: SparkSession, path: str, below: int | None = None) -> int | None:
    """The newest committed version (below ``below``); one listing, markers checked newest first."""
    for v in reversed(_version_numbers(spark, path)):
        if (below is None or v < below) and _committed(spark, path, v):
            return v
    return None


def write_version(df: DataFrame, path: str, version: int) -> None:
    """Write one version; rewriting the same version replaces it, so a rerun is harmless."""
    df.write.mode("overwrite").parquet(f"{path}/{VERSION_PREFIX}{int(version)}")


def read_version(spark: SparkSession, path: str, version: int) -> DataFrame:
    """One version of a versioned table."""
    return spark.read.parquet(f"{path}/{VERSION_PREFIX}{int(version)}")


class Lake:
    """Feeds under ``root`` and the published tables derived from them."""

    def __init__(self, spark: SparkSession, root: str, output: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.output = (output or self._default_output()).rstrip("/")

    def _default_output(self) -> str:
        base = self.spark.conf.get(OUTPUT_DIR_CONF, None)
        if not base:
            base = self.spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/ledgerlake"
        # One folder per feed root, so runs over different feeds never share outputs or
        # stream checkpoints. It depends on nothing else: a restart finds its state again
        # from any working directory and after an upgrade.
        root = self.root if "://" in self.root else os.path.abspath(self.root.removeprefix("file:"))
        tag = hashlib.md5(root.encode("utf-8")).hexdigest()[:10]
        return f"{base}/{os.path.basename(root) or 'feeds'}-{tag}"

    def feed(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.root, name)

    def path(self, name: str) -> str:
        return f"{self.output}/{name}"

    def publish(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as table ``name``, replacing an earlier run, and read it back."""
        write_table(df, self.output, name, partition_by=partition_by)
        return self.table(name)

    def publish_result(self, name: str, df: DataFrame) -> DataFrame:
        """Publish ``df`` as table ``name`` and return its rows from the checkpoint folder.

        For tables that several jobs write: what one job returned stays readable
        when another replaces the table's files.
        """
        self.checkpoint_dir()
        rows = df.checkpoint(eager=True)
        write_table(rows, self.output, name)
        return rows

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.output, name)

    def checkpoint_dir(self) -> str:
        return checkpoint_dir(self.spark)


def write_table(
    df: DataFrame,
    root: str,
    name: str,
    mode: str = "overwrite",
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    **options,
) -> None:
    """Publish a named table under ``root`` (replaced by default, never appended twice)."""
    if fmt == "parquet":
        options = {"compression": "zstd", **options}
    writer = df.write.mode(mode).format(fmt).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(f"{root.rstrip('/')}/{name}")


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet", **options) -> DataFrame:
    """Load a named table published under ``root``."""
    return spark.read.format(fmt).options(**options).load(f"{root.rstrip('/')}/{name}")
