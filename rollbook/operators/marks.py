"""Filter, unpivot and classify attendance marks using each school's code definitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    map_from_entries,
    min_by,
    struct,
    try_element_at,
    when,
)

from rollbook.config import BusinessRules
from rollbook.functions.records import all_not_null, any_of, is_not_in, is_not_deleted
from rollbook.functions.text import as_code, code_or_empty, is_not_blank
from rollbook.sources.district import District
from rollbook.sources.schemas import COUNTED_CELLS, CELL_TO_SLOT, STUDENT_SCHOOL_KEY


def filter_valid_attendance(attendance: DataFrame) -> DataFrame:
    """Keep non-deleted rows with a non-null student-school key and date."""
    return attendance.filter(
        is_not_deleted() & all_not_null(*STUDENT_SCHOOL_KEY, "att_date")
    )


def has_no_all_day_mark() -> Column:
    """Check whether the row has no all-day mark, in which case its period marks apply independently."""
    return code_or_empty("all_day") == ""


def is_tardy(rules: BusinessRules) -> Column:
    """Check whether any counted cell in the row contains the tardy code."""
    return any_of(as_code(cell) == rules.tardy_code for cell in COUNTED_CELLS)


def unpivot_cells(attendance: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Unpivot to one row per non-null counted cell, with the ``keep`` columns, ``slot`` and the raw ``code``."""
    value_cols = [col(cell).alias(slot) for cell, slot in CELL_TO_SLOT.items()]
    return attendance.unpivot(list(keep), value_cols, "slot", "code").filter(
        col("code").isNotNull()
    )


def unpivot_coded_cells(attendance: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Unpivot to one row per non-blank counted cell, with ``code`` normalized for comparison."""
    return (
        unpivot_cells(attendance, keep)
        .filter(is_not_blank("code"))
        .withColumn("code", as_code("code"))
    )


def aggregate_school_codes(absence_codes: DataFrame) -> DataFrame:
    """Aggregate to one row per ``school_id, code``, with the minimum ``attended`` and a ``means_absent`` flag.

    Soft-deleted definitions are included because existing attendance records still reference them.
    """
    return absence_codes.groupBy("school_id", as_code("code").alias("code")).agg(
        F.min("attended").alias("attended"),
        (count_if(col("attended") == 0) > 0).alias("means_absent"),
    )


def deduplicate_code_map(code_map: DataFrame, code: Column) -> DataFrame:
    """Deduplicate the district code map by ``code``, keeping the row with the lowest ``sheet_row``."""
    first_row = min_by(struct("title", "attended", "code_type"), "sheet_row")
    return (
        code_map.groupBy(code.alias("code"))
        .agg(first_row.alias("line"))
        .select("code", "line.*")
    )


def _get_absent_codes(absence_codes: DataFrame) -> DataFrame:
    return absence_codes.filter(
        (col("attended") == 0) & all_not_null("school_id", "code")
    ).select("school_id", as_code("code").alias("code"))


def with_absent_codes(attendance: DataFrame, absence_codes: DataFrame) -> DataFrame:
    """Add the school's absent codes as a map column, used by ``count_absent_definitions`` and ``is_absent``.

    A single join covers all seven cells of a row, and cell columns that a job does not use are
    pruned from the scan. The map has one entry per distinct absent code of the school.
    """
    codes_by_school = (
        _get_absent_codes(absence_codes)
        .repartition("school_id")
        .groupBy("school_id", "code")
        .count()
        .groupBy("school_id")
        .agg(
            map_from_entries(collect_list(struct("code", "count"))).alias(
                "absent_codes"
            )
        )
        .withColumn("absent_if_empty", try_element_at("absent_codes", lit("")))
    )
    return attendance.join(codes_by_school, "school_id", "left")


def count_absent_definitions(cell: str, exempt_codes: Sequence[str] = ()) -> Column:
    """Count the school's definitions that classify the cell's code as absent. Returns 0 for exempt codes."""
    code = as_code(cell)
    definition_count = try_element_at("absent_codes", code)
    if exempt_codes:
        definition_count = when(~code.isin(*exempt_codes), definition_count)
    # Most cells are empty, so that lookup is precomputed once per school.
    return coalesce(
        when(col(cell) == "", col("absent_if_empty")).otherwise(definition_count),
        lit(0),
    )


def is_absent(cell: str, exempt_codes: Sequence[str] = ()) -> Column:
    """Check whether the cell has a non-exempt code that the school defines as absent. Never null."""
    return count_absent_definitions(cell, exempt_codes) > 0


def filter_full_day_absences(
    attendance: DataFrame, absence_codes: DataFrame, rules: BusinessRules
) -> DataFrame:
    """Keep valid rows that record a full-day absence, without deduplicating. Supports streaming DataFrames."""
    non_exempt_codes = _get_absent_codes(absence_codes).filter(
        is_not_in(col("code"), rules.all_day_exempt)
    )
    return (
        filter_valid_attendance(attendance)
        .withColumn("code", as_code("all_day"))
        .join(non_exempt_codes, ["school_id", "code"], "left_semi")
    )


def absences(district: District) -> DataFrame:
    """Return the distinct ``school_id, student_no, att_date`` of full-day absences, regardless of enrollment."""
    absences_df = filter_full_day_absences(
        district.attendance, district.absence_codes, district.rules
    )
    return absences_df.select(*STUDENT_SCHOOL_KEY, "att_date").distinct()
