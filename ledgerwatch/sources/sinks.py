"""Idempotent per-batch folder writes, and the JDBC result-table sink.

A micro-batch that is retried (after a failure or a restart) reads the same
offsets and the same batch timestamp, so it produces the same rows. Its
folder is therefore written once: when the folder already carries Spark's
``_SUCCESS`` commit marker the write is skipped, and otherwise any leftovers
of an attempt that failed before committing are replaced.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

JDBC_BATCH_ROWS = 1000
COMMITS_AT_ONCE = 16


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of its Hadoop file system (any storage Spark writes to)."""
    sc = spark.sparkContext
    target = sc._jvm.org.apache.hadoop.fs.Path(path)
    return bool(target.getFileSystem(sc._jsc.hadoopConfiguration()).exists(target))


def children(spark: SparkSession, folder: str) -> list[str]:
    """Paths directly under ``folder``, asked of its Hadoop file system; none when it doesn't exist."""
    if not exists(spark, folder):
        return []
    sc = spark.sparkContext
    target = sc._jvm.org.apache.hadoop.fs.Path(folder)
    found = target.getFileSystem(sc._jsc.hadoopConfiguration()).listStatus(target)
    return [str(status.getPath()) for status in found]


def sizes(spark: SparkSession, paths: list[str]) -> list[int]:
    """Bytes of all files under each of ``paths``, folders of one table."""
    path, files = _file_system(spark, paths)
    return [files.getContentSummary(path(p)).getLength() for p in paths]


def committed(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write to ``folder`` has committed (its ``_SUCCESS`` marker exists)."""
    return bool(all_committed(spark, [folder]))


def all_committed(spark: SparkSession, folders: list[str]) -> list[str]:
    """Those of ``folders``, all of one table, whose write has committed."""
    path, files = _file_system(spark, folders)
    return [f for f in folders if files.exists(path(_marker(f)))]


def commit(spark: SparkSession, folders: list[str]) -> None:
    """Mark each of ``folders`` as committed; for a write that filled several at once."""
    path, files = _file_system(spark, folders)
    with ThreadPoolExecutor(COMMITS_AT_ONCE) as pool:
        list(pool.map(lambda folder: files.createNewFile(path(_marker(folder))), folders))


def _marker(folder: str) -> str:
    return f"{folder.rstrip('/')}/_SUCCESS"


def _file_system(spark: SparkSession, paths: list[str]):
    """Hadoop's path class and the file system of ``paths``, looked up once for all of them."""
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path
    return path, path(paths[0]).getFileSystem(sc._jsc.hadoopConfiguration()) if paths else None


def write_once(df: DataFrame, folder: str) -> bool:
    """Write ``df`` as Parquet to ``folder`` unless a committed copy is there.

    Returns whether it wrote.
    """
    if committed(df.sparkSession, folder):
        return False
    df.write.mode("overwrite").parquet(folder)
    return True


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_rows: int = JDBC_BATCH_ROWS) -> None:
    """Append rows to a database table, ``batch_rows`` rows per insert.

    Delivery is at least once: a retried batch appends its rows again.
    """
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_rows))
    df.write.jdbc(url, table, mode="append", properties=props)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str = "id", num_partitions: int = 8,
              bounds: tuple[int, int] | None = None) -> DataFrame:
    """Read a result table over JDBC, split into ranges of ``partition_column``.

    Without ``bounds`` the id range is looked up first with one small query.
    """
    props = dict(properties or {})
    if bounds is None:
        probe = spark.read.jdbc(
            url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b",
            properties=props,
        ).first()
        if probe is None or probe["lo"] is None:
            return spark.read.jdbc(url, table, properties=props)
        bounds = (int(probe["lo"]), int(probe["hi"]) + 1)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=bounds[0], upperBound=bounds[1],
                           numPartitions=num_partitions, properties=props)
