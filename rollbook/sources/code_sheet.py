"""Load the manually maintained sheet that maps each attendance code to its title and colour."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    nullif,
    row_number,
    struct,
    when,
)

from rollbook.functions.display import is_marked
from rollbook.functions.records import all_not_null
from rollbook.operators.marks import unpivot_cells
from rollbook.sources.csv_files import read_csv_header, read_csv
from rollbook.sources.schemas import SCHEMAS, get_declared_schema
from rollbook.sources.storage import checkpointed, resolve_job_dir, replace_table

log = logging.getLogger(__name__)

# The office's column names for code, title, attended and code_type.
OFFICE_HEADER = ["CD", "TI", "AD", "TY"]


def read_code_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read ``code_map`` from CSV. The header must match either the table's columns or ``OFFICE_HEADER``.

    The office format has no row number column, so rows are numbered from 2, as they appear in a spreadsheet.
    """
    schema = get_declared_schema("code_map")
    if [name.upper() for name in read_csv_header(spark, path)] != OFFICE_HEADER:
        return read_csv(spark, path, SCHEMAS["code_map"])
    fields = zip(OFFICE_HEADER, schema.fields[1:], strict=True)
    sheet_df = read_csv(
        spark,
        path,
        ", ".join(f"{name} {field.dataType.simpleString()}" for name, field in fields),
    )
    indexed_df = sheet_df.withColumn(
        "place", struct("_metadata.file_path", monotonically_increasing_id())
    )
    # A manually maintained sheet is small enough for a single-partition window.
    sheet_row = row_number().over(Window.orderBy("place")).cast("long") + 1
    return indexed_df.select(sheet_row, *OFFICE_HEADER).toDF(*schema.names)


def with_line_status(sheet_df: DataFrame) -> DataFrame:
    """Add ``status``: ``no_code``, ``shadowed`` (duplicates an earlier row's code), ``incomplete`` or ``ok``.

    Codes are matched exactly, as they are in the grid. Empty strings become null.
    """
    first_row = F.min("sheet_row").over(Window.partitionBy("code"))
    status = (
        when(~is_marked(col("code")), "no_code")
        .when(col("sheet_row") > first_row, "shadowed")
        .when(~all_not_null("title", "attended", "code_type"), "incomplete")
        .otherwise("ok")
    )
    normalized_columns = {
        column: nullif(column, lit("")) for column in ("code", "title")
    }
    return sheet_df.withColumns(normalized_columns).withColumn("status", status)


def _is_code_definition() -> Column:
    return col("status").isin("ok", "incomplete")


def with_mark_counts(sheet_df: DataFrame, attendance_df: DataFrame) -> DataFrame:
    """Add ``marks``: the number of attendance cells that take their label and colour from each sheet row."""
    code_counts_df = (
        unpivot_cells(attendance_df, keep=[])
        .filter(is_marked(col("code")))
        .groupBy("code")
        .count()
    )
    mark_count = coalesce(when(_is_code_definition(), col("count")), lit(0)).alias(
        "marks"
    )
    return sheet_df.join(code_counts_df, "code", "left").select(
        *sheet_df.columns, mark_count
    )


def load_code_sheet(
    sheet_path: str, attendance_df: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Load the sheet from CSV and return each row with its status and usage count (``marks``).

    Rows that define a code are written to ``usable``, one per code, and the rest to
    ``rejected``. An invalid header or a malformed row fails the load before anything is overwritten.
    """
    spark = attendance_df.sparkSession
    job_dir = resolve_job_dir(spark, output_dir, "code_sheet")
    validated_df = checkpointed(with_line_status(read_code_sheet(spark, sheet_path)))
    replace_table(
        validated_df.filter(_is_code_definition()).drop("status"), f"{job_dir}/usable"
    )
    if rejected_count := replace_table(
        validated_df.filter(~_is_code_definition()), f"{job_dir}/rejected"
    ).count():
        log.warning(
            "%d lines of the code sheet define nothing; see %s/rejected",
            rejected_count,
            job_dir,
        )
    return with_mark_counts(validated_df, attendance_df)
