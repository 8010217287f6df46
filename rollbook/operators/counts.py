"""School-year absence counts and cohort comparisons for the weekly report.

These counts follow the district's established method, in which a mark counts once for every
matching enrollment interval, calendar entry and code definition. The operators in ``ledger``
count each day once, and ``report_overcount_audit`` lists the discrepancies.

To avoid building one row per student and day, enrolled days are counted on day bitmasks and
marks are weighted by their number of matches.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    collect_list,
    count,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from rollbook.config import BusinessRules
from rollbook.functions.daymask import mask_date_range
from rollbook.functions.display import (
    absence_band,
    bar_width,
    template_language_id,
    round_half_even,
)
from rollbook.functions.records import any_of
from rollbook.operators.enrollment import SchoolYear
from rollbook.operators.joins import materialize_lookup, hint_hash_join
from rollbook.operators.marks import (
    filter_valid_attendance,
    count_absent_definitions,
    with_absent_codes,
)
from rollbook.operators.quantiles import compute_medians
from rollbook.operators.roster import build_roster
from rollbook.operators.school_days import (
    build_day_number_masks,
    count_scheduled_cells_by_date,
)
from rollbook.operators.scope import Scope
from rollbook.sources.district import District
from rollbook.sources.schemas import (
    COUNTED_CELLS,
    STUDENT_SCHOOL_KEY,
    STUDENT_SCHOOL_JOIN_KEY,
)
from rollbook.sources.storage import checkpointed

ALL_DAY = "num_all_day_abs"
CLASS = "num_class_abs"
RUN_STAY_KEY = [*STUDENT_SCHOOL_JOIN_KEY, "run_date"]


def _cell_weights(measure: str, rules: BusinessRules) -> list[Column]:
    """Return the weight that each cell of an attendance row contributes to the measure."""
    if measure == ALL_DAY:
        return [
            col("listings") * count_absent_definitions("all_day", rules.all_day_exempt)
        ]
    return [
        col(f"meets_{cell}") * count_absent_definitions(cell, rules.class_exempt)
        for cell in COUNTED_CELLS
    ]


def daily_absences(
    district: District, scope: Scope, measures: Sequence[str]
) -> DataFrame:
    """Sum each measure per student, school and school day (``att_date``) with an absence.

    Aggregating before the interval join limits its input to one row per day for each
    student-school pair.
    """
    weights = {measure: _cell_weights(measure, district.rules) for measure in measures}
    return (
        scope.restrict(filter_valid_attendance(district.attendance))
        .join(
            hint_hash_join(
                count_scheduled_cells_by_date(scope.restrict(district.calendar))
            ),
            ["school_id", "att_date"],
        )
        .transform(with_absent_codes, district.absence_codes)
        .filter(
            any_of(
                weight > 0
                for cell_weights in weights.values()
                for weight in cell_weights
            )
        )
        .groupBy(*STUDENT_SCHOOL_KEY, "att_date")
        .agg(
            *[
                F.sum(sum(cell_weights)).alias(measure)
                for measure, cell_weights in weights.items()
            ]
        )
    )


def join_covering_intervals(daily_df: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each daily row to every interval of the same student and school that contains its date."""
    in_interval = col("att_date").between(col("enter_date"), col("leave_date"))
    return daily_df.join(intervals, STUDENT_SCHOOL_JOIN_KEY).filter(in_interval)


def compute_year_counts(
    district: District, scope: Scope, measures: Sequence[str]
) -> DataFrame:
    """Compute ``num_days_enr`` (distinct enrolled day numbers) and the measures per run, student and school.

    Only students enrolled on at least one school day are included. Enrolled days and absences are
    unioned and aggregated together. Both reuse one scan and one shuffle of the intervals, which are
    repartitioned before they fan out into blocks of days.
    """
    year = SchoolYear.of(district.enrollments)
    intervals = year.filings(scope).repartition(*STUDENT_SCHOOL_JOIN_KEY)
    enrolled_mask = mask_date_range(
        col("open_days"), col("origin"), col("enter_date"), col("leave_date")
    )
    blocks = intervals.join(
        build_day_number_masks(district.calendar), "school_id"
    ).filter(enrolled_mask != 0)
    combined = blocks.groupBy(*RUN_STAY_KEY, "block").agg(
        bit_count(bit_or(enrolled_mask)).alias("days")
    )
    if measures:
        daily_df = daily_absences(district, scope, measures).filter(
            col("att_date") >= year.first_entry
        )
        combined = combined.unionByName(
            join_covering_intervals(daily_df, intervals), allowMissingColumns=True
        )
    enrolled_days = F.sum(when(col("block").isNotNull(), col("days"))).alias(
        "num_days_enr"
    )
    return (
        combined.groupBy(*RUN_STAY_KEY)
        .agg(
            count("days").alias("blocks"),
            enrolled_days,
            *(F.sum(name).alias(name) for name in measures),
        )
        .filter(col("blocks") > 0)
        .drop("blocks")
        .fillna(0, ["num_days_enr", *measures])
    )


def compute_roster_counts(
    district: District, scope: Scope, measures: Sequence[str] = (ALL_DAY, CLASS)
) -> DataFrame:
    """Return roster rows with at least one enrolled school day, with their counts and template language ``cl``.

    Requesting only ``ALL_DAY`` prunes the period columns from the attendance scan, and
    requesting no measures skips the scan entirely.
    """
    counts = compute_year_counts(district, scope, measures)
    return (
        build_roster(district, scope)
        .join(counts, RUN_STAY_KEY)
        .withColumn("cl", template_language_id())
    )


def compute_cohort_counts(
    district: District, scope: Scope, measures: Sequence[str] = (ALL_DAY,)
) -> DataFrame:
    """Select and checkpoint the ``compute_roster_counts`` columns needed for a cohort comparison.

    The comparison reads the counts twice: once for the median and once for the output rows.
    """
    student_cols = [
        "student_id",
        *STUDENT_SCHOOL_KEY,
        "last_name",
        "first_name",
        "grade",
        "cl",
    ]
    return checkpointed(
        compute_roster_counts(district, scope, measures).select(
            "run_date", *student_cols, *measures
        )
    )


def with_cohort_median(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``num_days_avg_miss``, the rounded median of all-day absences for each run.

    With ``group_cols``, such as ``school_id`` or ``grade``, the median is computed per group within the run.
    """
    if group_cols:
        # A struct key makes the join null-safe.
        keyed = counts.withColumn("peers", struct("run_date", *group_cols))
        rounded_median = round_half_even(col("median")).alias("num_days_avg_miss")
        group_medians = compute_medians(keyed, ["peers"], ALL_DAY).select(
            "peers", rounded_median
        )
        return keyed.join(materialize_lookup(group_medians), "peers").drop("peers")
    map_entry = struct("run_date", round_half_even(col("median")))
    # Collect a single map of run date to median, for use as a scalar subquery.
    run_medians = compute_medians(counts, ["run_date"], ALL_DAY).agg(
        map_from_entries(collect_list(map_entry))
    )
    return counts.withColumn(
        "num_days_avg_miss", try_element_at(run_medians.scalar(), "run_date")
    )


def with_comparison(
    counts: DataFrame, rules: BusinessRules, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the cohort median, the student and cohort bar widths, and the student's absence band."""
    student_absences = col(ALL_DAY)
    cohort_median = col("num_days_avg_miss")
    return with_cohort_median(counts, group_cols).withColumns(
        {
            "stumiss_width": bar_width(student_absences, cohort_median),
            "avgmiss_width": bar_width(cohort_median, student_absences),
            "abs_graph_bg": absence_band(student_absences, cohort_median, rules),
        }
    )
