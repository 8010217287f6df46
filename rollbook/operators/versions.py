"""Treat attendance rows as versions of a student-day, ordered by ``recorded_at`` and ``entry_id``.

The first and latest versions are selected by aggregation. Partial aggregation keeps one candidate
per key in each task before the shuffle, so duplicate deliveries and frequent edits cannot cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, shiftleft, shiftright, struct, xxhash64

from rollbook.functions.records import all_not_null
from rollbook.operators.ordering import aggregate_by, repartition_evenly
from rollbook.sources.schemas import STUDENT_DAY_KEY
from rollbook.sources.storage import row_count_upper_bound

VERSION_ORDER = ["recorded_at", "entry_id"]
# A block holds up to 2**12 consecutive student numbers of one school and day.
_BLOCK_BITS = 12


def filter_valid_versions(attendance: DataFrame) -> DataFrame:
    """Keep rows whose student-day key columns are all non-null."""
    return attendance.filter(all_not_null(*STUDENT_DAY_KEY))


def save(*columns: Column | str) -> Column:
    """Wrap the columns in a struct that sorts in version order."""
    return struct(*VERSION_ORDER, *columns)


def latest_first_order() -> list[Column]:
    """Return sort keys that put the latest version first."""
    return [desc(column) for column in VERSION_ORDER]


def aggregate_by_student_day(attendance: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate the versions of each student-day."""
    return aggregate_by(filter_valid_versions(attendance), STUDENT_DAY_KEY, *aggregates)


def aggregate_by_student_day_in_blocks(
    df: DataFrame, *aggregates: Column, at_most: int | None = None
) -> DataFrame:
    """Like ``aggregate_by_student_day``, for full tables in which most student-days have one or two rows.

    Consecutive student numbers of a school and day stay clustered and sorted, so that shuffle data
    and output files compress well. Partitions are sized for ``at_most`` rows, which defaults to an
    upper bound on the row count of the table's files.
    """
    at_most = row_count_upper_bound(df) if at_most is None else at_most
    block_hash = xxhash64("school_id", "day_no", shiftright("student_no", _BLOCK_BITS))
    sort_key = shiftleft(block_hash, _BLOCK_BITS).bitwiseOR(
        col("student_no").bitwiseAND(2**_BLOCK_BITS - 1)
    )
    versions = filter_valid_versions(df).withColumn(
        "_block", shiftright("student_no", _BLOCK_BITS)
    )
    clustered = repartition_evenly(
        versions, "school_id", "day_no", "_block", at_most=at_most
    )
    return (
        clustered.groupBy(sort_key.alias("_order"), *STUDENT_DAY_KEY, "_block")
        .agg(*aggregates)
        .drop("_order", "_block")
    )


def get_latest_versions(
    attendance: DataFrame, columns: Sequence[Column | str]
) -> DataFrame:
    """Return one row per student-day with the given columns from its latest version."""
    versions = attendance.withColumn("save", save(*columns))
    return aggregate_by_student_day(versions, F.max("save").alias("save")).select(
        *STUDENT_DAY_KEY, "save.*"
    )


def get_first_and_latest_versions(
    attendance: DataFrame, columns: Sequence[Column | str]
) -> DataFrame:
    """Return one row per student-day with the given columns in the ``first`` and ``newest`` version structs."""
    versions = attendance.withColumn("save", save(*columns))
    return aggregate_by_student_day(
        versions, F.min("save").alias("first"), F.max("save").alias("newest")
    )
