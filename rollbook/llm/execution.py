"""Execution helpers for the operators: size-bounded Arrow batches, lineage truncation and salted joins."""

import ctypes
import io
import platform
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.llm.arrays import lengths_to_offsets, find_run_starts
from rollbook.session import session_defaults
from rollbook.sources.storage import checkpointed, get_shared_dir

Columns = Sequence[np.ndarray | pa.Array | list]

MEGABYTE = 2**20
MAX_HOT_KEYS = 1000
ROWS_PER_SALT = 500
_MAX_SALTS = 10_000

_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors. Skipped when run from an archive, which the submitter has already shipped."""
    if spark.sparkContext in _contexts_with_package or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(
        zip_buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
    archive_path = f"{get_shared_dir(spark)}/{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(archive_path)
    stream = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).create(
        hadoop_path, False
    )
    stream.write(zip_buffer.getvalue())
    stream.close()
    spark.sparkContext.addPyFile(archive_path)
    _contexts_with_package.add(spark.sparkContext)


def release_freed_memory() -> None:
    """Release unused memory held by the Arrow and glibc allocators to the operating system."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def _split_batch(batch: pa.RecordBatch, target_bytes: int) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of roughly ``target_bytes``. A single row is never split, even if oversized."""
    row_bytes = np.zeros(batch.num_rows, np.int64)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
        elif pa.types.is_list(column.type):
            row_bytes += 4 * pc.list_value_length(column).fill_null(0).to_numpy()
    starts = find_run_starts(lengths_to_offsets(row_bytes)[:-1] // target_bytes)
    for start, length in zip(
        starts, np.diff(starts, append=batch.num_rows), strict=True
    ):
        yield batch.slice(start, length)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
    batch_bytes: int = 4 * MEGABYTE,
) -> DataFrame:
    """Apply ``func`` to each partition's non-empty, size-bounded batches to produce the columns of ``schema``."""
    distribute_package(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(
            chunk for batch in batches for chunk in _split_batch(batch, batch_bytes)
        ):
            yield pa.record_batch(list(columns), schema=arrow_schema)
            # Python workers are reused across tasks and would otherwise retain their peak memory.
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    batch_bytes: int = 4 * MEGABYTE,
) -> DataFrame:
    """Like ``map_partitions``, but apply ``func`` to one batch at a time."""
    return map_partitions(df, lambda batches: map(func, batches), schema, batch_bytes)


def derive_columns(
    df: DataFrame,
    keep: Sequence[str],
    input_cols: Sequence,
    func: Callable[..., Columns],
    schema: str,
    batch_bytes: int = 4 * MEGABYTE,
) -> DataFrame:
    """Return the ``keep`` columns plus the row-aligned columns that ``func`` computes from the ``input_cols`` arrays.

    A derived column replaces a ``keep`` column of the same name. An input that names a passthrough column is
    sent to Python only once.
    """
    derived_schema = StructType.fromDDL(schema)
    passthrough_fields = [
        df.schema[name] for name in keep if name.lower() not in derived_schema.names
    ]
    passthrough_names = [field.name for field in passthrough_fields]
    projection = [
        col("`" + name.replace("`", "``") + "`") for name in passthrough_names
    ]
    input_indices = []
    for column in input_cols:
        is_passthrough = isinstance(column, str) and column in passthrough_names
        input_indices.append(
            passthrough_names.index(column) if is_passthrough else len(projection)
        )
        if not is_passthrough:
            projection.append(column)
    num_passthrough = len(passthrough_fields)
    return map_batches(
        df.select(*projection).toDF(*(f"c{i}" for i in range(len(projection)))),
        lambda batch: [
            *batch.columns[:num_passthrough],
            *func(*map(batch.column, input_indices)),
        ],
        StructType([*passthrough_fields, *derived_schema]),
        batch_bytes,
    )


def filter_texts(
    df: DataFrame, predicate: Callable[[pa.Array], np.ndarray | pa.Array]
) -> DataFrame:
    """Keep rows whose ``text`` satisfies ``predicate``. Nulls are evaluated as empty, and invalid UTF-8 is repaired."""
    text_index = [name.lower() for name in df.columns].index("text")
    sanitized_df = df.withColumn("text", make_valid_utf8("text"))
    renamed_df = sanitized_df.toDF(*(f"c{i}" for i in range(len(df.columns))))

    def filter_batch(batch: pa.RecordBatch) -> Columns:
        return batch.filter(predicate(batch.column(text_index).fill_null(""))).columns

    return map_batches(renamed_df, filter_batch, renamed_df.schema, 2 * MEGABYTE).toDF(
        *df.columns
    )


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to a reliable checkpoint and let Spark clean up the upstream shuffle files."""
    with session_defaults(df.sparkSession, _MATERIALIZE_CONF):
        # A DataFrame captures these settings at creation, so create a new one with select("*").
        return checkpointed(df.select("*"))


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key_counts_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a narrow ``lookup_df`` with one row per key, salting hot keys to mitigate skew.

    ``key_counts_df`` holds the join keys followed by each key's row count in ``df``. Only the top ``MAX_HOT_KEYS``
    keys are broadcast and salted; any key beyond that limit accounts for less than 0.1% of the rows.
    """
    *keys, count_col = key_counts_df.columns
    top_keys_df = (
        key_counts_df.where(col(count_col) > ROWS_PER_SALT)
        .orderBy(desc(count_col), *keys)
        .limit(MAX_HOT_KEYS)
    )
    target_salts = least(ceil(col(count_col) / ROWS_PER_SALT), lit(_MAX_SALTS))
    hot_keys_df = broadcast(top_keys_df.select(*keys, target_salts.alias("_salts")))
    num_salts = coalesce("_salts", lit(1))
    salted_df = df.join(hot_keys_df, keys, "left").withColumn(
        "_salt", pmod(xxhash64(*df.columns), num_salts)
    )
    replicated_df = lookup_df.join(hot_keys_df, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt", "_salts")
