"""Comparison views of the report's counts for principals and counselors."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    count_distinct,
    desc,
    lit,
    row_number,
    when,
)

from rollbook.config import DEFAULT_RUN_DATE
from rollbook.functions.display import BANDS, absence_band
from rollbook.functions.records import all_not_null
from rollbook.operators.counts import (
    ALL_DAY,
    CLASS,
    compute_cohort_counts,
    compute_roster_counts,
    with_cohort_median,
)
from rollbook.operators.joins import materialize_lookup
from rollbook.operators.marks import filter_valid_attendance
from rollbook.operators.quantiles import build_histogram, compute_medians
from rollbook.operators.school_days import (
    get_latest_dates,
    report_days,
    filter_school_days,
)
from rollbook.operators.scope import ScheduledRuns, SingleRun
from rollbook.sources.district import District


def band_transitions(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the change in each student's colour band since the previous week's report.

    Each report's bands are based on its own median. For a student with several records at a school,
    the record with the most absences is used.
    """
    district = District(spark, data_dir)
    snapshot_dates = {"before": run_date - timedelta(weeks=1), "after": run_date}
    scope = ScheduledRuns(district.cohort_schedule, list(snapshot_dates.values()))

    def build_snapshot_aggs(name: str) -> list[Column]:
        absences, median = (
            F.max(when(col("run_date") == snapshot_dates[name], col(column)))
            for column in (ALL_DAY, "num_days_avg_miss")
        )
        band = when(
            absences.isNotNull(), absence_band(absences, median, district.rules)
        )
        return [absences.alias(f"absences_{name}"), band.alias(f"band_{name}")]

    rank_before, rank_after = (
        array_position(lit(list(BANDS)), col(f"band_{name}")) for name in snapshot_dates
    )
    movement = (
        when(rank_before.isNull(), "new")
        .when(rank_after.isNull(), "gone")
        .when(rank_after > rank_before, "worse")
        .when(rank_after < rank_before, "better")
        .otherwise("same")
    )
    return (
        with_cohort_median(compute_cohort_counts(district, scope))
        .filter(all_not_null("student_id"))
        .groupBy(col("school_id").alias("sc"), col("student_id").alias("id"))
        .agg(*build_snapshot_aggs("before"), *build_snapshot_aggs("after"))
        .withColumn("movement", movement)
    )


def school_grade_comparison(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compare each student's absent days with the exact medians for their school and grade.

    ``share_below`` is the fraction of the school's students with strictly fewer absent days. All three
    statistics are computed from histograms, so they scale to schools of any size.
    """
    columns = ["student_id", "school_id", "student_no", "grade", ALL_DAY]
    counts = compute_cohort_counts(District(spark, data_dir), SingleRun(run_date))
    school_key = ["school_id"]
    grade_key = ["school_id", "grade"]
    frequencies = counts.groupBy(*grade_key, ALL_DAY).count()
    stats = materialize_lookup(
        frequencies.join(
            compute_medians(frequencies, school_key, ALL_DAY, "count").toDF(
                *school_key, "school_median"
            ),
            school_key,
        )
        .join(
            compute_medians(frequencies, grade_key, ALL_DAY, "count").toDF(
                *grade_key, "grade_median"
            ),
            grade_key,
        )
        .join(
            build_histogram(frequencies, school_key, ALL_DAY, "count"),
            [*school_key, ALL_DAY],
        )
        .withColumn("share_below", col("below") / col("total"))
    )
    return counts.join(stats, [*grade_key, ALL_DAY]).select(
        *columns, "school_median", "grade_median", "share_below"
    )


def counselor_watchlist(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    min_class_absences: int = 12,
    list_length: int = 10,
) -> DataFrame:
    """Return the students with the most class absences for each counselor.

    Students whose counselor is unknown share one list per school. Spark applies the top-N limit in
    each task before the shuffle.
    """
    district = District(spark, data_dir)
    rank_window = Window.partitionBy("school_id", "counselor").orderBy(
        desc(CLASS), desc(ALL_DAY), "student_no"
    )
    return (
        compute_roster_counts(district, SingleRun(run_date))
        .filter(col("grade") >= district.rules.counselor_min_grade)
        .filter(col(CLASS) >= min_class_absences)
        .select("school_id", "counselor", "student_no", CLASS, ALL_DAY)
        .distinct()
        .withColumn("list_rank", row_number().over(rank_window))
        .filter(col("list_rank") <= list_length)
        .select("school_id", "counselor", "list_rank", "student_no", CLASS, ALL_DAY)
    )


def school_recent_days(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each school's latest school days and whether the report includes them.

    The anchor school's calendar determines the report days for all schools. Where ``in_report`` is false,
    ``marked_students`` is the number of students whose families never see that day's marks.
    """
    district = District(spark, data_dir)
    school_day_key = ["school_id", "cal_date"]
    school_days = filter_school_days(district.calendar, run_date)
    recent_days = get_latest_dates(
        school_days, "school_id", district.rules.report_days, "day_rank"
    )
    student_counts = (
        filter_valid_attendance(district.attendance)
        .filter(
            col("att_date").between(
                recent_days.agg(F.min("cal_date")).scalar(), run_date
            )
        )
        .withColumnRenamed("att_date", "cal_date")
        .join(recent_days, school_day_key, "left_semi")
        .groupBy(*school_day_key)
        .agg(count_distinct("student_no").alias("marked_students"))
    )
    report_days_df = report_days(district.calendar, [run_date], district.rules)
    in_report = col("report_day").isNotNull().alias("in_report")
    return (
        recent_days.join(broadcast(report_days_df), "cal_date", "left")
        .join(student_counts, school_day_key, "left")
        .select(*school_day_key, "day_rank", in_report, "marked_students")
        .fillna(0, ["marked_students"])
    )
