"""Incremental reads of attendance files, tracked with a watermark per file."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, xxhash64

from rollbook.operators.joins import broadcast_if_small
from rollbook.sources.district import District
from rollbook.sources.schemas import get_declared_schema
from rollbook.sources.storage import checkpointed, escape_glob, create_empty_df
from rollbook.sources.upsert_table import UpsertTable

_FILES_SCHEMA = "file bigint, last_saved timestamp, settled_before timestamp"


def _file_fingerprint() -> Column:
    """Hash the file's path, size and modification time, so a rewritten file is treated as new."""
    return xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).alias("file")


def _is_pending(timestamp_column: str) -> Column:
    return col("settled_before").isNull() | (
        col(timestamp_column) >= col("settled_before")
    )


def _opened(files_df: DataFrame) -> DataFrame:
    """Read the listed files, adding the ``file`` fingerprint and its ``settled_before`` watermark to each row."""
    spark = files_df.sparkSession
    schema = get_declared_schema("attendance")
    # Safe to collect: there is one row per file, and Spark keeps the file listing on the driver anyway.
    patterns = [escape_glob(row.path) for row in files_df.select("path").collect()]
    if patterns:
        df = (
            spark.read.schema(schema)
            .parquet(*patterns)
            .select("*", _file_fingerprint())
        )
    else:
        df = create_empty_df(spark, schema.add("file", "long"))
    return df.join(
        broadcast_if_small(files_df.select("file", "settled_before"), len(patterns)),
        "file",
    )


class IncrementalReader:
    """Read the attendance records that a job has not yet committed, skipping files that contain none.

    ``new`` contains the rows of new files. ``unsettled`` also includes rows of tracked files at or after their
    watermark. ``digest`` changes whenever any file in the table changes.
    """

    def __init__(self, district: District, path: str):
        spark = district.spark
        self._known = UpsertTable(spark, path, _FILES_SCHEMA, ["file"])
        listing_df = spark.read.load(district.paths("attendance"), "binaryFile").select(
            "path", _file_fingerprint()
        )
        files_df = checkpointed(listing_df.join(self._known.read(), "file", "left"))
        self.digest = f"{(files_df.agg(bit_xor('file')).first()[0] or 0) % 2**64:016x}"

        self._wanted = files_df.filter(_is_pending("last_saved"))
        df = _opened(self._wanted)
        self.new = df.filter(col("settled_before").isNull())
        self.unsettled = df.filter(_is_pending("recorded_at"))

    def unsettled_since(self, cutoff: Column) -> DataFrame:
        """Return pending rows recorded at or after ``cutoff``, skipping files whose latest row is older."""
        df = _opened(self._dated_files.filter(col("last_saved") >= cutoff))
        return df.filter(_is_pending("recorded_at") & (col("recorded_at") >= cutoff))

    def settle(self, cutoff: Column, label: str) -> None:
        """Commit ``cutoff`` as the watermark, marking all earlier records as processed."""
        self._known.upsert(
            self._dated_files.withColumn("settled_before", cutoff), label
        )

    @cached_property
    def _dated_files(self) -> DataFrame:
        """The pending files with their latest ``recorded_at``. Only new files are scanned to compute it."""
        latest_df = self.new.groupBy("file").agg(
            F.max("recorded_at").alias("last_saved")
        )
        new_files_df = self._wanted.drop("last_saved").join(latest_df, "file")
        return checkpointed(
            self._wanted.filter(col("settled_before").isNotNull()).unionByName(
                new_files_df
            )
        )
