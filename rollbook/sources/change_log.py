"""Change data capture (CDC) of attendance inserts, updates and deletes, for a source with no update timestamps."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, lit, max_by, struct, when

from rollbook.functions.text import packed, unpack_field
from rollbook.operators.ordering import aggregate_by
from rollbook.operators.versions import aggregate_by_student_day_in_blocks
from rollbook.sources.schemas import ALL_CELLS, STUDENT_DAY_KEY
from rollbook.sources.storage import row_count_upper_bound
from rollbook.sources.upsert_table import UpsertTable

VALUE_COLUMNS = ["att_date", *ALL_CELLS]
EXTRACT_SCHEMA = (
    "school_id bigint, student_no bigint, day_no int, att_date date, "
    + ", ".join(f"{cell} string" for cell in ALL_CELLS)
)
LOG_SCHEMA = f"extract_date date, {EXTRACT_SCHEMA}, change_type string, changed_columns array<string>, old_all_day string"


def detect_changes(log_df: DataFrame, extract_df: DataFrame) -> DataFrame:
    """Return one row per student-day whose latest logged values differ from the extract.

    Each row has the new values plus ``change_type, changed_columns, old_all_day``. Comparison is exact
    and null-safe. Rows with an incomplete key are skipped, and duplicate keys in the extract resolve
    to the maximum value. A single aggregation both replays the log and matches it to the extract.
    """
    old = col("old")
    new = col("new")
    extract_date = col("extract_date")
    base_columns = [*STUDENT_DAY_KEY, "att_date"]
    cells = packed(ALL_CELLS)
    history_df = log_df.select(
        *base_columns,
        extract_date,
        when(col("change_type") != "delete", cells).alias("cells"),
    )
    combined_df = history_df.unionByName(
        extract_df.select(*base_columns, cells.alias("cells")), allowMissingColumns=True
    )
    values = when(col("cells").isNotNull(), struct("att_date", "cells"))
    paired_df = aggregate_by_student_day_in_blocks(
        combined_df,
        max_by(values, extract_date).alias("old"),
        F.max(when(extract_date.isNull(), values)).alias("new"),
        at_most=row_count_upper_bound(log_df, extract_df),
    )
    changes_df = paired_df.filter(~old.eqNullSafe(new)).select(
        *STUDENT_DAY_KEY,
        when(old.isNull(), "insert")
        .when(new.isNull(), "delete")
        .otherwise("update")
        .alias("change_type"),
        new["att_date"].alias("att_date"),
        old["att_date"].alias("old_att_date"),
        *(
            unpack_field(new["cells"], index).alias(cell)
            for index, cell in enumerate(ALL_CELLS)
        ),
        *(
            unpack_field(old["cells"], index).alias(f"old_{cell}")
            for index, cell in enumerate(ALL_CELLS)
        ),
    )
    is_update = col("change_type") == "update"
    diff_exprs = [
        when(is_update & ~col(f"old_{name}").eqNullSafe(col(name)), name)
        for name in VALUE_COLUMNS
    ]
    changed_columns = array_compact(array(*diff_exprs)).alias("changed_columns")
    return changes_df.select(
        *STUDENT_DAY_KEY, *VALUE_COLUMNS, "change_type", changed_columns, "old_all_day"
    )


class ChangeLog:
    """A persistent log of the changes between consecutive full extracts. The extracts themselves are not stored."""

    def __init__(self, spark: SparkSession, path: str):
        keys = ["extract_date", *STUDENT_DAY_KEY]
        self._table = UpsertTable(
            spark, path, LOG_SCHEMA, keys, divided_by=col("extract_date")
        )

    def add_extract(self, extract_df: DataFrame, extract_date: date) -> None:
        """Atomically log the changes between this extract and the previous one.

        Extracts must be added in date order, one per date. Re-adding the latest extract is a no-op.
        """
        label = f"{extract_date:%Y%m%d}"
        latest_label = max(self._table.labels(), default="")
        changes_df = detect_changes(self._table.read(), extract_df)
        if label < latest_label or (label == latest_label and not changes_df.isEmpty()):
            raise ValueError(
                f"the log already holds an extract of {latest_label}; give this one a later date"
            )
        self._table.upsert(
            changes_df.withColumn("extract_date", lit(extract_date)), label
        )

    def replayed(self) -> DataFrame:
        """Reconstruct the latest extract by replaying the log."""
        latest = F.max(struct("extract_date", "change_type", *VALUE_COLUMNS)).alias(
            "last"
        )
        current_df = aggregate_by(self._table.read(), STUDENT_DAY_KEY, latest).filter(
            col("last.change_type") != "delete"
        )
        return current_df.select(
            *STUDENT_DAY_KEY, *(f"last.{name}" for name in VALUE_COLUMNS)
        )

    def summary(self) -> DataFrame:
        """Return every change with its old and new all-day code."""
        detail_columns = [
            "change_type",
            "changed_columns",
            "old_all_day",
            col("all_day").alias("new_all_day"),
        ]
        return self._table.read().select(
            "extract_date", *STUDENT_DAY_KEY, *detail_columns
        )
