"""Checkpoint and output directory helpers, and utilities for reading and writing Parquet tables."""

import re
import tempfile
import uuid
from collections.abc import Collection, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from rollbook.session import session_defaults

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# These settings let Spark compute row counts from Parquet footers.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rollbook-"))
    return spark.sparkContext.getCheckpointDir()


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    spark = rows.sparkSession
    shared_dir = get_shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir)
    return rows.checkpoint()


def resolve_job_dir(spark: SparkSession, output_dir: str | None, job_name: str) -> str:
    """Return the job's directory under ``output_dir``, which defaults to a new path in the shared directory.

    A job rerun with the same ``output_dir`` resumes from its stored state.
    """
    root = output_dir or f"{get_shared_dir(spark)}/rollbook-{uuid.uuid4().hex}"
    return f"{str(root).rstrip('/')}/{job_name}"


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob on any Hadoop-compatible file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    statuses = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().toString() for status in statuses or [])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def touch(spark: SparkSession, file_path: str) -> None:
    """Create an empty file on any Hadoop-compatible file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(file_path)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path, False).close()


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins against it are optimized away."""
    return (
        spark.range(0)
        .select(*[lit(None).cast(f.dataType).alias(f.name) for f in schema])
        .limit(0)
    )


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist yet."""
    if not glob_paths(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def row_count_upper_bound(*dfs: DataFrame) -> int:
    """Return an upper bound on the total row count, for sizing tasks.

    The inputs must only have been filtered or projected. Parquet sources are counted from their
    footers; any other source requires a full count.
    """
    spark = dfs[0].sparkSession
    patterns = []
    upper_bound = 0
    for df in dfs:
        files = df.inputFiles()
        if files and all(file.endswith(".parquet") for file in files):
            patterns += [escape_glob(unquote(file)) for file in files]
        else:
            upper_bound += df.count()
    if patterns:
        with session_defaults(spark, _AGGREGATE_PUSHDOWN_CONF):
            upper_bound += spark.read.schema("unread int").parquet(*patterns).count()
    return upper_bound


def _build_writer(
    rows: DataFrame, divided_by: str | None, rebalance: bool = True
) -> DataFrameWriter:
    """Build a writer that partitions by the ``divided_by`` column, if given.

    Rebalancing avoids small files while still spreading a skewed partition over many tasks.
    It is not worth the shuffle when there are only a few partition values.
    """
    if divided_by is None:
        return rows.write
    return (
        rows.hint("rebalance", divided_by) if rebalance else rows
    ).write.partitionBy(divided_by)


def create_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new table and read it back. Fails if the path already exists."""
    rows.write.parquet(path)
    return read_table(rows.sparkSession, path, rows.schema)


def create_scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` like ``checkpointed``, but as Parquet, which is columnar and several times smaller.

    The table is written to a new directory that is deleted when the application exits.
    """
    spark = rows.sparkSession
    scratch_dir = f"{get_shared_dir(spark)}/rollbook-scratch-{uuid.uuid4().hex}"
    with session_defaults(
        spark, {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
    ):
        table = create_table(rows, scratch_dir)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(
        hadoop_path
    )
    return table


def replace_table(
    rows: DataFrame, path: str, divided_by: str | None = None, rebalance: bool = True
) -> DataFrame:
    """Overwrite the entire table with ``rows`` and read it back."""
    _build_writer(rows, divided_by, rebalance).option(
        "partitionOverwriteMode", "static"
    ).parquet(path, "overwrite")
    return read_table(rows.sparkSession, path, rows.schema)


def replace_partitions(rows: DataFrame, path: str, divided_by: str) -> None:
    """Overwrite the partitions present in ``rows``, leaving all other partitions untouched."""
    _build_writer(rows, divided_by).option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite"
    )


def replace_school_partitions(
    rows: DataFrame,
    path: str,
    school_col: str,
    schools: Collection[int] | None,
    format: str = "parquet",
    **options,
) -> None:
    """Overwrite the partitions of ``schools`` (all if ``None``), including those with no data in ``rows``.

    Dynamic partition overwrite only replaces partitions that receive rows, so any requested school
    that still has its old files after the write is overwritten with an empty DataFrame.
    """
    spark = rows.sparkSession
    pattern = f"{path}/{school_col}=*/part-*"
    old_files = set(glob_paths(spark, pattern))
    rows.write.save(
        path,
        format,
        "overwrite",
        school_col,
        partitionOverwriteMode="dynamic",
        **options,
    )
    stale_schools = {
        int(file.split("/")[-2].partition("=")[2])
        for file in old_files & set(glob_paths(spark, pattern))
    }
    for school in stale_schools if schools is None else stale_schools & set(schools):
        empty_df = create_empty_df(spark, rows.drop(school_col).schema)
        empty_df.write.save(
            f"{path}/{school_col}={school:d}", format, "overwrite", **options
        )


def append_rows(
    rows: DataFrame, path: str, divided_by: str | None = None, rebalance: bool = True
) -> None:
    """Append ``rows`` to a table."""
    _build_writer(rows, divided_by, rebalance).parquet(path, "append")


def not_yet_stored(
    rows: DataFrame, path: str, keys: Sequence[str], within: Column | None = None
) -> DataFrame:
    """Return the rows whose key is not in the table. Appending only these makes reruns idempotent.

    ``within`` is a predicate on the keys that all of ``rows`` must satisfy. It enables file
    skipping when scanning the existing keys.
    """
    existing = read_table(rows.sparkSession, path, rows.select(*keys).schema)
    return rows.join(
        existing if within is None else existing.filter(within), list(keys), "left_anti"
    )
