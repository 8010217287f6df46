"""Trace views that explain why a student is on or off the roster and who receives their message."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, weekday

from rollbook.config import DEFAULT_RUN_DATE
from rollbook.functions.dates import format_iso_date, utc_date
from rollbook.functions.display import template_language_id, letter_language
from rollbook.functions.records import (
    has_enrollment_started,
    is_active,
    is_in_regular_class,
    is_not_deleted,
)
from rollbook.operators.report import COMPARISON_FIELDS
from rollbook.operators.roster import (
    get_contact_pairs,
    get_eligible_students,
    filter_mail_contacts,
    record_priority_order,
    build_roster,
    with_counselor,
    with_description,
    with_record_rank,
    with_school_name,
)
from rollbook.operators.scope import ScheduledRuns, Schools, load_cohort, load_schools
from rollbook.sources.district import District
from rollbook.sources.schemas import STUDENT_SCHOOL_KEY

RECORD_KEY = ["student_id", *STUDENT_SCHOOL_KEY]


def records_due(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return all student records at the schools scheduled for the run date, with their scheduled layout."""
    district = District(spark, data_dir)
    scheduled = ScheduledRuns(district.cohort_schedule, [run_date])
    return scheduled.with_layout(scheduled.per_run(district.students)).select(
        "run_date", *RECORD_KEY, "layout"
    )


def run_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None
) -> DataFrame:
    """Return the eligible record count per school, with the formatted run date and its schedule weekday."""
    district, scope = load_schools(spark, data_dir, run_date, schools)
    run_columns = [
        format_iso_date("run_date").alias("run_date"),
        weekday("run_date").alias("weekday"),
    ]
    record_count = count("*").alias("records")
    return (
        get_eligible_students(district, scope)
        .groupBy(*run_columns, "school_id")
        .agg(record_count)
    )


def undeleted_records(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None
) -> DataFrame:
    """Return the records that have not been soft-deleted."""
    district, scope = load_schools(spark, data_dir, run_date, schools)
    return (
        scope.restrict(district.students).filter(is_not_deleted()).select(*RECORD_KEY)
    )


def active_records(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None
) -> DataFrame:
    """Return the cohort's records that are at an eligible school and have no status tag."""
    district, scope = load_cohort(spark, data_dir, run_date, schools)
    active_df = scope.restrict(district.students).filter(is_active(district.rules))
    return active_df.select(*RECORD_KEY, "status_tag")


def regular_class_records(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None
) -> DataFrame:
    """Return the records whose grade and program are non-null and not excluded."""
    district, scope = load_schools(spark, data_dir, run_date, schools)
    regular_class_df = scope.restrict(district.students).filter(
        is_in_regular_class(district.rules)
    )
    return regular_class_df.select(*RECORD_KEY, "grade", "program")


def entered_records(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None
) -> DataFrame:
    """Return the records whose enrollment started on or before the run date."""
    district, scope = load_schools(spark, data_dir, run_date, schools)
    entered_df = scope.per_run(district.students).filter(
        has_enrollment_started(col("run_date"))
    )
    return entered_df.select(*RECORD_KEY, "enter_date")


def ranked_records(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None
) -> DataFrame:
    """Return each record's rank among the student's records across all schools."""
    district, scope = load_schools(spark, data_dir, run_date, schools)
    records_df = district.students.select(
        *RECORD_KEY, "deleted", "enter_date", "leave_date", "status_tag"
    )
    ranked_df = with_record_rank(records_df, record_priority_order())
    return scope.restrict(ranked_df).select(*RECORD_KEY, "deleted", "enter_date", "rn")


def school_names(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None
) -> DataFrame:
    """Look up the school name for each eligible record."""
    district, scope = load_schools(spark, data_dir, run_date, schools)
    enriched_df = with_school_name(
        get_eligible_students(district, scope), district.schools
    )
    return enriched_df.select(*RECORD_KEY, "school_name")


def assigned_counselors(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None
) -> DataFrame:
    """Look up the staff name for each eligible record's counselor number."""
    district, scope = load_schools(spark, data_dir, run_date, schools)
    enriched_df = with_counselor(
        get_eligible_students(district, scope), district.staff, district.rules
    )
    return enriched_df.select(*RECORD_KEY, "counselor_no", "staff_name")


def shown_counselors(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None
) -> DataFrame:
    """Return the counselor displayed on the roster, which is blank for the lower grades."""
    district, scope = load_schools(spark, data_dir, run_date, schools)
    return build_roster(district, scope).select(*RECORD_KEY, "grade", "counselor")


def fluency_labels(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None
) -> DataFrame:
    """Look up the description of each eligible record's fluency code."""
    district, scope = load_schools(spark, data_dir, run_date, schools)
    enriched_df = with_description(
        get_eligible_students(district, scope), district.code_lookup, "LF"
    )
    return enriched_df.select(*RECORD_KEY, "fluency", "fluency_label")


def birth_dates(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None
) -> DataFrame:
    """Return each eligible record's birth timestamp and the UTC date derived from it."""
    district, scope = load_schools(spark, data_dir, run_date, schools)
    birth_date = utc_date("birth_ts").alias("birth_date")
    return get_eligible_students(district, scope).select(
        *RECORD_KEY, "birth_ts", birth_date
    )


def letter_languages(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None
) -> DataFrame:
    """Return each eligible record's two language fields and the letter language selected from them."""
    district, scope = load_schools(spark, data_dir, run_date, schools)
    language = letter_language().alias("language")
    return get_eligible_students(district, scope).select(
        *RECORD_KEY, "corr_lang", "home_lang", language
    )


def language_numbers(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None
) -> DataFrame:
    """Return the raw letter language and the language ID ``cl`` used to select the template."""
    district, scope = load_schools(spark, data_dir, run_date, schools)
    language_columns = [
        letter_language().alias("language"),
        template_language_id().alias("cl"),
    ]
    return get_eligible_students(district, scope).select(*RECORD_KEY, *language_columns)


def report_identities(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None
) -> DataFrame:
    """Return the roster's identifying columns, aliased to the report's short column names."""
    district, scope = load_schools(spark, data_dir, run_date, schools)
    aliased_columns = [
        col(COMPARISON_FIELDS[name]).alias(name) for name in ("sc", "id", "ln", "fn")
    ]
    return build_roster(district, scope).select("run_date", *aliased_columns)


def willing_contacts(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None
) -> DataFrame:
    """Return the contacts who opted in to attendance mail and have an email address."""
    district, scope = load_schools(spark, data_dir, run_date, schools)
    opted_in_df = filter_mail_contacts(district.contacts, district.rules)
    return (
        opted_in_df
        if schools is None
        else opted_in_df.join(
            scope.restrict(district.students), "student_id", "left_semi"
        )
    )


def contacts_by_record(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None
) -> DataFrame:
    """Return one row per eligible record and opted-in contact email, with a null email if there is none."""
    district, scope = load_schools(spark, data_dir, run_date, schools)
    emails_df = (
        filter_mail_contacts(district.contacts, district.rules)
        .select("student_id", "email")
        .distinct()
    )
    return (
        get_eligible_students(district, scope)
        .select(*RECORD_KEY)
        .join(emails_df, "student_id", "left")
    )


def address_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None
) -> DataFrame:
    """Return the distinct (contact email, parent email) pairs, leaving missing addresses null."""
    district, scope = load_schools(spark, data_dir, run_date, schools)
    return get_contact_pairs(
        get_eligible_students(district, scope), district.contacts, district.rules
    )


def mailing_list(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None
) -> DataFrame:
    """Return the address pairs for a mail-merge tool, with nulls replaced by ``''``."""
    district, scope = load_schools(spark, data_dir, run_date, schools)
    students_df = get_eligible_students(district, scope)
    return get_contact_pairs(students_df, district.contacts, district.rules).fillna("")
