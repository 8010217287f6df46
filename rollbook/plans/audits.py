"""Data quality checks to run before bad records reach a family or a state report."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    get,
    least,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from rollbook.config import DEFAULT_RUN_DATE
from rollbook.functions.dates import date_array
from rollbook.functions.records import all_not_null, is_not_deleted
from rollbook.functions.text import as_code, code_or_empty, null_to_empty
from rollbook.operators.counts import ALL_DAY, compute_roster_counts
from rollbook.operators.enrollment import get_current_enrollments
from rollbook.operators.ledger import compute_student_totals
from rollbook.operators.marks import (
    absences,
    unpivot_coded_cells,
    aggregate_school_codes,
    deduplicate_code_map,
)
from rollbook.operators.ordering import aggregate_by
from rollbook.operators.repeats import DuplicateKeyFilter
from rollbook.operators.school_days import get_school_dates
from rollbook.operators.scope import Schools, SingleRun, load_schools
from rollbook.operators.versions import save
from rollbook.operators.week import ReportWeek
from rollbook.sources.district import District
from rollbook.sources.schemas import (
    COUNTED_CELLS,
    STUDENT_SCHOOL_KEY,
    STUDENT_SCHOOL_JOIN_KEY,
    STUDENT_DAY_KEY,
)

# The primary key that the jobs assume for each table. The source does not enforce it.
ASSUMED_KEYS = {
    "students": STUDENT_SCHOOL_KEY,
    "contacts": ["student_id", "email"],
    "enrollments": [*STUDENT_SCHOOL_KEY, "school_year", "enter_date"],
    "attendance": STUDENT_DAY_KEY,
    "calendar": ["school_id", "day_no"],
    "absence_codes": ["school_id", "code"],
    "schools": ["school_id"],
    "staff": ["school_id", "staff_no"],
    "code_lookup": ["table_code", "field_code", "code"],
}


def _audit_table_key(name: str, df: DataFrame) -> DataFrame:
    keys, dtypes = ASSUMED_KEYS[name], dict(df.dtypes)
    normalized_keys = [
        as_code(key).alias(key) if dtypes[key] == "string" else key for key in keys
    ]
    row_count = col("rows")
    has_complete_key = all_not_null(*keys)

    def sum_or_zero(column: Column) -> Column:
        return coalesce(F.sum(column), lit(0))

    _, duplicate_candidates = DuplicateKeyFilter.of(df, xxhash64(*df.columns)).split(df)
    duplicate_counts = (
        duplicate_candidates.groupBy(*df.columns)
        .count()
        .select((col("count") - 1).alias("copies"))
    )
    return (
        df.groupBy(*normalized_keys)
        .agg(count("*").alias("rows"))
        .unionByName(duplicate_counts, allowMissingColumns=True)
        .agg(
            lit(name).alias("table_name"),
            sum_or_zero(row_count).alias("total_rows"),
            sum_or_zero(when(~has_complete_key, row_count)).alias("null_key_rows"),
            count_if(has_complete_key & (row_count > 1)).alias("repeated_keys"),
            sum_or_zero(when(has_complete_key, row_count - 1)).alias("surplus_rows"),
            sum_or_zero(col("copies")).alias("exact_repeats"),
        )
    )


def source_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each table's assumed key for nulls and duplicates. Duplicate keys silently inflate the counts.

    Raises ``SchemaError`` if a declared column is missing from a table or has the wrong type.
    """
    district = District(spark, data_dir)
    audits = [
        _audit_table_key(name, district.checked_table(name)) for name in ASSUMED_KEYS
    ]
    return reduce(DataFrame.union, audits)


def orphan_marks(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return attendance rows left out of the year's counts because no student, school day or enrollment matches."""
    district = District(spark, data_dir)
    columns = ["entry_id", *STUDENT_SCHOOL_KEY, "att_date"]
    attendance = district.attendance.filter(is_not_deleted()).select(*columns)

    # Keep one interval per entry date, so the calendar bounds the array size for each student-school key.
    intervals = (
        get_current_enrollments(district.enrollments)
        .filter(all_not_null(*STUDENT_SCHOOL_KEY, "enter_date"))
        .groupBy(*STUDENT_SCHOOL_KEY, "enter_date")
        .agg(F.max(coalesce("leave_date", lit(run_date))).alias("leave_date"))
        .groupBy(*STUDENT_SCHOOL_JOIN_KEY)
        .agg(collect_list(struct("enter_date", "leave_date")).alias("intervals"))
    )
    student_enrollments = (
        district.students.filter(is_not_deleted() & all_not_null(*STUDENT_SCHOOL_KEY))
        .select(*STUDENT_SCHOOL_JOIN_KEY, lit(True).alias("known"))
        .distinct()
        .join(intervals, STUDENT_SCHOOL_JOIN_KEY, "left")
    )
    school_days = get_school_dates(district.calendar).select(
        "school_id", col("cal_date").alias("att_date"), lit(True).alias("open")
    )
    is_enrolled = exists(
        "intervals", lambda i: col("att_date").between(i.enter_date, i.leave_date)
    )
    reason = (
        when(~all_not_null(*STUDENT_SCHOOL_KEY, "att_date"), "missing_key")
        .when(col("known").isNull(), "unknown_student")
        .when(col("open").isNull(), "not_school_day")
        .when(~coalesce(is_enrolled, lit(False)), "not_enrolled")
    )
    # Both joins are many-to-one, so Spark is free to split a skewed or null join key.
    return (
        attendance.join(school_days, ["school_id", "att_date"], "left")
        .join(student_enrollments, STUDENT_SCHOOL_JOIN_KEY, "left")
        .select(*columns, reason.alias("reason"))
        .filter(all_not_null("reason"))
        .distinct()
    )


def report_overcount_audit(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return students whose report overcounts their absent days.

    The report counts a day again for each overlapping enrollment and duplicate row, and counts
    future-dated marks if the leave date is in the future.
    """
    district = District(spark, data_dir)
    return (
        compute_roster_counts(district, SingleRun(run_date), [ALL_DAY])
        .select(*STUDENT_SCHOOL_KEY, col(ALL_DAY).alias("reported"))
        .distinct()
        .join(
            compute_student_totals(district, run_date).drop("enrolled_days"),
            STUDENT_SCHOOL_KEY,
            "left",
        )
        .fillna(0, ["absent_days"])
        .withColumn("excess", col("reported") - col("absent_days"))
        .filter(col("excess") != 0)
    )


def stored_totals_reconciliation(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Reconcile the office's stored day counters with totals computed from the calendar, enrollments and marks."""
    district = District(spark, data_dir)
    status = (
        when(~all_not_null("stored_enrolled", "stored_absent"), "no_counter")
        .when(col("stored_enrolled") != col("enrolled_days"), "enrolled_differs")
        .when(col("stored_absent") != col("absent_days"), "absent_differs")
        .otherwise("agrees")
    )
    return (
        district.students.filter(is_not_deleted() & all_not_null(*STUDENT_SCHOOL_KEY))
        .groupBy(*STUDENT_SCHOOL_KEY)
        .agg(
            F.max("days_enrolled").alias("stored_enrolled"),
            F.max("days_absent").alias("stored_absent"),
        )
        .join(compute_student_totals(district, run_date), STUDENT_SCHOOL_KEY, "left")
        .fillna(0, ["enrolled_days", "absent_days"])
        .withColumn("status", status)
    )


def code_definition_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return codes in use that a school's code table and the district code map define differently or not at all.

    Counts use the school's table and colours use the code map, so each conflict produces an
    inconsistent message.
    """
    district = District(spark, data_dir)
    school_absent = col("means_absent")
    map_absent = col("sheet_means_absent")
    code_map = deduplicate_code_map(district.code_map, as_code("code")).select(
        "code", col("attended").eqNullSafe(0).alias("sheet_means_absent")
    )
    problem = (
        when(school_absent.isNull() & map_absent.isNull(), "undefined")
        .when(school_absent.isNull(), "not_in_school")
        .when(map_absent.isNull(), "not_in_map")
        .when(school_absent != map_absent, "disagree")
    )
    attendance = district.attendance.filter(
        is_not_deleted() & all_not_null("school_id")
    )
    # Few marks have a conflict, so filter first and then deduplicate redelivered rows.
    return (
        unpivot_coded_cells(attendance, ["entry_id", *STUDENT_SCHOOL_KEY])
        .join(
            aggregate_school_codes(district.absence_codes),
            ["school_id", "code"],
            "left",
        )
        .join(code_map, "code", "left")
        .select(
            "entry_id", "slot", *STUDENT_SCHOOL_KEY, "code", problem.alias("problem")
        )
        .filter(all_not_null("problem"))
        .distinct()
        .groupBy("school_id", "code", "problem")
        .agg(count("*").alias("marks"), count_distinct("student_no").alias("students"))
    )


def audit_sample(
    spark: SparkSession, data_dir: str, *, per_school: int = 25, seed: int = 1
) -> DataFrame:
    """Return a reproducible random sample of absences, stratified by school, to check against paper notes.

    ``weight`` is the number of absences that each sampled row represents. Absences are ranked by
    a seeded hash, and each task shuffles only its top ``per_school`` rows for each school.
    """
    absences_df = absences(District(spark, data_dir))
    sample_window = Window.partitionBy("school_id").orderBy(
        xxhash64(lit(seed).cast("bigint"), *STUDENT_SCHOOL_KEY, "att_date"),
        "student_no",
        "att_date",
    )
    populations = absences_df.groupBy("school_id").agg(count("*").alias("population"))
    return (
        absences_df.withColumn("draw", row_number().over(sample_window))
        .filter(col("draw") <= per_school)
        .join(populations, "school_id")
        .withColumn("weight", col("population") / least("population", lit(per_school)))
        .drop("draw")
    )


def report_grid_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None
) -> DataFrame:
    """Return weekly grid cells that show a deleted, superseded or misdated mark, or omit a current one.

    The current code comes from the latest row for the date across all of the student's records at the
    school, unless that row is deleted. ``problem`` is ``not_shown``, ``not_on_record`` or ``other_code``.
    """
    district, scope = load_schools(spark, data_dir, run_date, schools)
    week = ReportWeek.of(district, scope)
    student_key = ["student_id", "school_id"]
    dates = week.dates[run_date]
    day_key = [*student_key, "report_day"]
    students = scope.restrict(district.students).filter(
        is_not_deleted() & all_not_null(*student_key)
    )
    codes = array(*map(code_or_empty, COUNTED_CELLS))

    week_attendance = scope.restrict(district.attendance).filter(
        col("att_date").isin(dates)
    )
    latest_version = F.max(save(when(is_not_deleted(), codes).alias("codes"))).alias(
        "last"
    )
    source_df = (
        aggregate_by(week_attendance, [*STUDENT_SCHOOL_KEY, "att_date"], latest_version)
        .join(
            students.select("student_id", *STUDENT_SCHOOL_KEY).distinct(),
            STUDENT_SCHOOL_JOIN_KEY,
        )
        .select(
            *student_key,
            array_position(date_array(dates), col("att_date"))
            .cast("int")
            .alias("report_day"),
            "last"
        )
    )
    grid_df = (
        week.shown_rows()
        .join(students.select(*student_key).distinct(), student_key)
        .select(*day_key, codes.alias("shown"))
    )
    combined_df = source_df.unionByName(grid_df, allowMissingColumns=True)

    shown_code, current_code = (
        null_to_empty(get(column, "slot")) for column in ("shown", "last.codes")
    )
    problem = (
        when(shown_code == "", "not_shown")
        .when(current_code == "", "not_on_record")
        .otherwise("other_code")
    )
    return (
        aggregate_by(
            combined_df,
            day_key,
            F.max("last").alias("last"),
            F.max("shown").alias("shown"),
        )
        .withColumn("slot", explode(lit(list(range(len(COUNTED_CELLS))))))
        .filter(shown_code != current_code)
        .select(
            "school_id",
            "student_id",
            "report_day",
            "slot",
            shown_code,
            current_code,
            problem,
        )
        .toDF("sc", "id", "report_day", "slot", "shown_code", "current_code", "problem")
    )
