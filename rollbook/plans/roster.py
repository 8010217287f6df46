"""Student record jobs: active roster, contact reachability and duplicate detection."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
)

from rollbook.config import DEFAULT_RUN_DATE
from rollbook.functions.dates import utc_date
from rollbook.functions.records import (
    all_not_null,
    is_not_deleted,
    is_valid_email,
    is_eligible_contact,
)
from rollbook.functions.text import as_code, normalize_text, is_not_blank
from rollbook.operators.enrollment import is_open_enrollment
from rollbook.operators.roster import (
    CODED_FIELDS,
    get_contact_pairs,
    get_eligible_students,
    record_priority_order,
    build_roster,
    get_student_code_descriptions,
    with_record_rank,
)
from rollbook.operators.scope import SingleRun
from rollbook.operators.similar_names import similar_names
from rollbook.sources.district import District
from rollbook.sources.storage import checkpointed

ROSTER_COLUMNS = [
    "student_id",
    "school_id",
    "student_no",
    "last_name",
    "first_name",
    "birth_date",
    "grade",
    "corr_lang",
    "home_lang",
    "parent_email",
    "days_absent",
    "days_enrolled",
    "days_present",
    "school_name",
    "counselor",
    "fluency_label",
]


def active_roster(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Sequence[int] | None = None,
) -> DataFrame:
    """Return the records eligible on the run date, with school name, counselor and fluency label.

    ``rn`` is the 1-based rank of a student's records within ``schools``: open enrollments first,
    then by earliest entry date.
    """
    records = build_roster(District(spark, data_dir), SingleRun(run_date, schools))
    records = records.withColumns(
        {"birth_date": utc_date("birth_ts"), "left": ~is_open_enrollment()}
    )
    sort_columns = ["left", "enter_date", *ROSTER_COLUMNS]
    ranked = with_record_rank(
        records.select(*sort_columns),
        [asc_nulls_last(column) for column in sort_columns],
    )
    return ranked.select(*ROSTER_COLUMNS, "rn")


def student_contacts(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Sequence[int] | None = None,
) -> DataFrame:
    """Return each eligible student's distinct contact and parent emails, filling nulls with ``''``."""
    district = District(spark, data_dir)
    students = get_eligible_students(district, SingleRun(run_date, schools))
    return get_contact_pairs(students, district.contacts, district.rules).fillna("")


def unreachable_students(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return eligible students with no valid recipient for the weekly message, with a reason code."""
    district = District(spark, data_dir)
    without_parent_email = (
        get_eligible_students(district, SingleRun(run_date))
        .filter(all_not_null("student_id"))
        .groupBy("student_id")
        .agg(count_if(is_valid_email(normalize_text("parent_email"))).alias("usable"))
        .filter(col("usable") == 0)
    )
    is_eligible = is_eligible_contact(district.rules)
    contact_counts = district.contacts.groupBy("student_id").agg(
        count("*").alias("contact_rows"),
        count_if(is_eligible).alias("willing"),
        count_if(is_eligible & is_valid_email(normalize_text("email"))).alias(
            "reachable"
        ),
    )
    reason = (
        when(col("contact_rows") == 0, "no_contacts")
        .when(col("willing") == 0, "none_willing")
        .otherwise("no_usable_address")
    )
    return (
        without_parent_email.join(contact_counts, "student_id", "left")
        .fillna(0, ["contact_rows", "willing", "reachable"])
        .filter(col("reachable") == 0)
        .select("student_id", "contact_rows", reason.alias("reason"))
    )


def primary_student_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's highest-priority record, with their record and distinct school counts."""
    record = struct(
        "school_id",
        "student_no",
        "enter_date",
        "deleted",
        is_open_enrollment().alias("is_open"),
    )
    return (
        District(spark, data_dir)
        .students.filter(all_not_null("student_id"))
        .groupBy("student_id")
        .agg(
            min_by(record, struct(*record_priority_order())).alias("record"),
            count("*").alias("records"),
            count_distinct("school_id").alias("school_count"),
        )
        .select("student_id", "record.*", "records", "school_count")
    )


def student_code_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each language, program and status code per school and look up its description."""
    district = District(spark, data_dir)
    code_columns = [
        as_code(column).alias(field_code) for field_code, column in CODED_FIELDS.items()
    ]
    descriptions = (
        get_student_code_descriptions(district.code_lookup)
        .groupBy("field_code", "code")
        .agg(F.min("description").alias("description"))
    )
    return (
        district.students.filter(is_not_deleted())
        .unpivot("school_id", code_columns, "field_code", "code")
        .filter(col("code") != "")
        .groupBy("school_id", "field_code", "code")
        .agg(count("*").alias("records"))
        .join(descriptions, ["field_code", "code"], "left")
        .select("school_id", "field_code", "code", "description", "records")
    )


def duplicate_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of student IDs that are likely duplicate registrations.

    Two records match if birth date and last name are equal and the first names are within an edit
    distance of 2. Fuzzy matching runs on distinct names, which are then joined back to student IDs.
    """
    blocking_keys = ["birth_date", "last_name"]
    students = (
        District(spark, data_dir)
        .students.filter(is_not_deleted() & all_not_null("student_id", "birth_ts"))
        .filter(is_not_blank("last_name") & is_not_blank("first_name"))
        .select(
            utc_date("birth_ts").alias("birth_date"),
            normalize_text("last_name").alias("last_name"),
            normalize_text("first_name").alias("name"),
            "student_id",
        )
    )
    # Skip signature generation for single-student blocks, which make up nearly all blocks.
    multi_student_blocks = (
        students.groupBy(*blocking_keys)
        .agg((F.min("student_id") < F.max("student_id")).alias("shared"))
        .filter("shared")
    )
    candidates = checkpointed(
        students.join(multi_student_blocks, blocking_keys, "left_semi").distinct()
    )
    distinct_names = candidates.drop("student_id").distinct()
    matches = similar_names(distinct_names, blocking_keys).unionByName(
        distinct_names.withColumns({"other": col("name"), "distance": lit(0)})
    )
    other_candidates = candidates.withColumnsRenamed(
        {"name": "other", "student_id": "other_id"}
    )
    id_columns = ["student_id", "other_id"]
    return (
        matches.join(candidates, [*blocking_keys, "name"])
        .join(other_candidates, [*blocking_keys, "other"])
        .filter(col("student_id") != col("other_id"))
        .groupBy(least(*id_columns).alias("id_a"), greatest(*id_columns).alias("id_b"))
        .agg(F.min("distance").alias("distance"))
    )
