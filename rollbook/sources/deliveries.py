"""Ingest attendance CSV deliveries and quarantine invalid rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bit_or,
    coalesce,
    col,
    collect_set,
    dayofmonth,
    lit,
    struct,
    to_json,
    when,
)

from rollbook.functions.dates import month_start
from rollbook.functions.daymask import day_of_month_mask
from rollbook.functions.records import all_not_null, any_of
from rollbook.functions.text import as_code, is_not_blank
from rollbook.operators.joins import materialize_lookup
from rollbook.operators.ordering import repartition_evenly
from rollbook.operators.repeats import DuplicateKeyFilter
from rollbook.sources.csv_files import CORRUPT_RECORD_COLUMN, read_csv_permissive
from rollbook.sources.district import District
from rollbook.sources.schemas import (
    ALL_CELLS,
    SCHEMAS,
    STUDENT_SCHOOL_KEY,
    STUDENT_DAY_KEY,
)
from rollbook.sources.storage import (
    append_rows,
    resolve_job_dir,
    not_yet_stored,
    read_table,
    create_scratch_table,
)

ACCEPTED = "accepted"
OUTCOME_COLUMNS = ["entry_id", *STUDENT_SCHOOL_KEY, "att_date", "status"]


def with_validation_status(
    df: DataFrame, calendar_df: DataFrame, absence_codes_df: DataFrame
) -> DataFrame:
    """Add ``status``: ``accepted``, or the first validation check that the row fails."""
    # Days of a month with the same day_no offset share a bitmask, which keeps the calendar small enough to broadcast.
    month_columns = {
        "month_start": month_start("att_date"),
        "lag": col("day_no").cast("long") - dayofmonth("att_date"),
    }
    join_keys = ["school_id", *month_columns]
    dates_df = calendar_df.withColumnRenamed("cal_date", "att_date").withColumns(
        month_columns
    )
    day_masks_df = dates_df.groupBy(*join_keys).agg(
        bit_or(day_of_month_mask("att_date")).alias("days")
    )
    # Each school's array has one element per distinct code.
    codes_df = absence_codes_df.groupBy("school_id").agg(
        collect_set(as_code("code")).alias("codes")
    )

    def is_unknown_code(cell: str) -> Column:
        return is_not_blank(cell) & ~array_contains("codes", as_code(cell)).eqNullSafe(
            True
        )

    status = (
        when(all_not_null(CORRUPT_RECORD_COLUMN), "unreadable")
        .when(~all_not_null(*STUDENT_DAY_KEY, "att_date"), "missing_key")
        .when(~col("deleted").isin(0, 1).eqNullSafe(True), "bad_flag")
        .when(
            coalesce("days", lit(0)).bitwiseAND(day_of_month_mask("att_date")) == 0,
            "bad_day",
        )
        .when(any_of(is_unknown_code(cell) for cell in ALL_CELLS), "unknown_code")
        .otherwise(ACCEPTED)
    )
    joined_df = (
        df.withColumns(month_columns)
        .join(materialize_lookup(day_masks_df), join_keys, "left")
        .join(materialize_lookup(codes_df), "school_id", "left")
    )
    return joined_df.select(*df.columns, status.alias("status"))


def _read_delivery_lines(district: District, path: str) -> DataFrame:
    """Read the delivery files, keeping only the raw text of corrupt records.

    A record missing ``entry_id`` or ``recorded_at`` is treated as corrupt, since it cannot be deduplicated.
    Corrupt records get a null ``entry_id``, so a corrected version is not skipped as a duplicate.
    """
    df = read_csv_permissive(district.spark, path, SCHEMAS["attendance"])
    data_columns = [column for column in df.columns if column != CORRUPT_RECORD_COLUMN]
    incomplete_record_json = when(
        ~all_not_null("entry_id", "recorded_at"), to_json(struct(*data_columns))
    )
    df = df.withColumn(
        CORRUPT_RECORD_COLUMN, coalesce(CORRUPT_RECORD_COLUMN, incomplete_record_json)
    )
    return df.withColumns(
        {
            column: when(col(CORRUPT_RECORD_COLUMN).isNull(), col(column))
            for column in data_columns
        }
    )


def filter_new_lines(
    df: DataFrame, accepted_path: str, quarantine_path: str
) -> DataFrame:
    """Return the records that are in neither table, matching parsed ones by ``entry_id`` and corrupt ones by raw text.

    The two groups are split before the joins to avoid join keys that are null for nearly every row.
    """
    is_corrupt = col(CORRUPT_RECORD_COLUMN).isNotNull()
    parsed_df = (
        df.filter(~is_corrupt)
        .transform(not_yet_stored, accepted_path, ["entry_id"])
        .transform(
            not_yet_stored, quarantine_path, ["entry_id"], all_not_null("entry_id")
        )
    )
    corrupt_df = not_yet_stored(
        df.filter(is_corrupt), quarantine_path, [CORRUPT_RECORD_COLUMN], is_corrupt
    )
    return parsed_df.unionByName(corrupt_df)


def find_existing_entry_ids(
    attendance_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Return the distinct entry IDs in ``incoming_df`` that already exist in ``attendance_df``.

    Only stored IDs within the incoming ID range can match, and pushing that filter down lets Parquet skip files.
    The stored IDs are repartitioned so that each task can sort in memory even if the range spans the whole year.
    """
    incoming_ids_df = incoming_df.select("entry_id")
    min_id, max_id = incoming_ids_df.agg(F.min("entry_id"), F.max("entry_id")).first()
    stored_ids_df = attendance_df.select("entry_id").filter(
        col("entry_id").between(min_id, max_id)
    )
    return incoming_ids_df.join(
        repartition_evenly(stored_ids_df, "entry_id"), "entry_id", "left_semi"
    ).distinct()


def load_deliveries(
    district: District,
    deliveries_dir: str,
    output_dir: str | None = None,
    *,
    extend_district: bool = False,
) -> DataFrame:
    """Load every CSV file under ``deliveries_dir`` and return the status of all entries loaded so far.

    Valid rows are appended to the ``accepted`` table, partitioned by school, and also to the district's
    attendance table if ``extend_district`` is set. Invalid and corrupt rows are appended to ``quarantine``
    with the rejection reason in ``status``. Rows already in a table are skipped, so the load is idempotent:
    a delivery can be reloaded and an interrupted load can be retried.
    """
    spark = district.spark
    job_dir = resolve_job_dir(spark, output_dir, "attendance_deliveries")
    accepted_path = f"{job_dir}/accepted"
    quarantine_path = f"{job_dir}/quarantine"
    validated_df = create_scratch_table(
        with_validation_status(
            _read_delivery_lines(district, deliveries_dir),
            district.calendar,
            district.absence_codes,
        )
    )
    unique_df, possible_duplicates_df = DuplicateKeyFilter.of(
        validated_df, col("entry_id")
    ).split(validated_df)
    # The stored files are listed here, so both appends deduplicate against the tables as they were before this load.
    new_df = filter_new_lines(
        unique_df.union(possible_duplicates_df.distinct()),
        accepted_path,
        quarantine_path,
    )
    is_valid = col("status") == ACCEPTED
    valid_df = new_df.filter(is_valid).drop(CORRUPT_RECORD_COLUMN, "status")
    if extend_district:
        to_append_df = valid_df
        if district.has("attendance"):
            existing_ids_df = materialize_lookup(
                find_existing_entry_ids(
                    district.attendance, validated_df.filter(is_valid)
                )
            )
            to_append_df = valid_df.join(existing_ids_df, "entry_id", "left_anti")
        district.extend("attendance", to_append_df)
    append_rows(valid_df, accepted_path, "school_id")
    append_rows(new_df.filter(~is_valid), quarantine_path)

    outcome_schema = validated_df.select(*OUTCOME_COLUMNS).schema
    accepted_df = read_table(spark, accepted_path, outcome_schema).withColumn(
        "status", lit(ACCEPTED)
    )
    return accepted_df.union(
        read_table(spark, quarantine_path, outcome_schema).filter(
            all_not_null("entry_id")
        )
    )
