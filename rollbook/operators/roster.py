"""Build the roster of report-eligible students and look up their email recipients."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from rollbook.config import BusinessRules
from rollbook.functions.display import counselor_display_name
from rollbook.functions.records import all_not_null, is_eligible, is_eligible_contact
from rollbook.functions.text import as_code, normalize_text, is_not_blank
from rollbook.operators.ordering import OrderedGroups
from rollbook.operators.scope import Scope
from rollbook.sources.district import District

# The coded columns of ``students``, keyed by their field code in ``code_lookup``.
STUDENT_TABLE_CODE = "STU"
CODED_FIELDS = {
    "LF": "fluency",
    "HL": "home_lang",
    "CL": "corr_lang",
    "SP": "program",
    "TG": "status_tag",
}


def get_eligible_students(district: District, scope: Scope) -> DataFrame:
    """Return the student records eligible for a report, one row per record and run date."""
    return scope.per_run(district.students).filter(
        is_eligible(district.rules, col("run_date"))
    )


def get_student_code_descriptions(code_lookup: DataFrame) -> DataFrame:
    """Return ``field_code, code, description`` for the student entries in the generic code table."""
    return code_lookup.filter(as_code("table_code") == STUDENT_TABLE_CODE).select(
        as_code("field_code").alias("field_code"),
        as_code("code").alias("code"),
        "description",
    )


def with_school_name(students: DataFrame, schools: DataFrame) -> DataFrame:
    """Add ``school_name``."""
    return students.join(schools, "school_id", "left")


def with_counselor(
    students: DataFrame, staff: DataFrame, rules: BusinessRules
) -> DataFrame:
    """Add the assigned counselor's ``staff_name`` and the report's display name, ``counselor``."""
    counselors = staff.withColumnRenamed("staff_no", "counselor_no")
    return students.join(counselors, ["school_id", "counselor_no"], "left").withColumn(
        "counselor", counselor_display_name(col("grade"), col("staff_name"), rules)
    )


def with_description(
    students: DataFrame, code_lookup: DataFrame, field_code: str
) -> DataFrame:
    """Add the description of one coded column ``x`` as ``x_label``."""
    column = CODED_FIELDS[field_code]
    labels = (
        get_student_code_descriptions(code_lookup)
        .filter(col("field_code") == field_code)
        .select("code", col("description").alias(f"{column}_label"))
    )
    return students.join(labels, as_code(column) == col("code"), "left").drop("code")


def build_roster(district: District, scope: Scope) -> DataFrame:
    """Return eligible student records enriched with school name, counselor and fluency label.

    A duplicate key in a lookup table duplicates the student, both here and in every downstream
    count. Use ``source_key_audit`` to check the tables for duplicate keys.
    """
    return (
        get_eligible_students(district, scope)
        .transform(with_school_name, district.schools)
        .transform(with_counselor, district.staff, district.rules)
        .transform(with_description, district.code_lookup, "LF")
    )


def nulls_last_sort_keys(*columns: str) -> list[Column]:
    """Return sort keys that put nulls last, even inside a struct, where they sort first by default."""
    return [key for column in columns for key in (col(column).isNull(), col(column))]


def record_priority_order() -> list[Column]:
    """Return ascending sort keys that put a student's primary record first: non-deleted, open, oldest."""
    return [
        col("deleted"),
        col("leave_date").isNotNull(),
        *nulls_last_sort_keys("enter_date"),
        as_code("status_tag"),
        *nulls_last_sort_keys("school_id", "student_no"),
    ]


def with_record_rank(records: DataFrame, sort_keys: list[Column]) -> DataFrame:
    """Add ``rn``, a 1-based row number per student. All records with a null ID form one group."""
    return (
        OrderedGroups.of(records, ["student_id"], sort_keys)
        .with_sum_before("rn", lit(1))
        .rows()
        .withColumn("rn", (col("rn") + 1).cast("int"))
    )


def filter_mail_contacts(contacts: DataFrame, rules: BusinessRules) -> DataFrame:
    """Keep contacts that are subscribed to attendance email and have a non-blank address."""
    return contacts.filter(is_eligible_contact(rules) & is_not_blank("email"))


def get_contact_pairs(
    students: DataFrame, contacts: DataFrame, rules: BusinessRules
) -> DataFrame:
    """Return distinct ``student_id, email, parent_email``; ``email`` is null for students without contacts.

    Both sides are deduplicated first, so duplicate rows cannot fan out in the join.
    """
    contact_emails = (
        filter_mail_contacts(contacts, rules).select("student_id", "email").distinct()
    )
    parent_emails = students.select("student_id", "parent_email").distinct()
    return parent_emails.join(contact_emails, "student_id", "left").select(
        "student_id", "email", "parent_email"
    )


def get_family_addresses(
    students: DataFrame, contacts: DataFrame, rules: BusinessRules
) -> DataFrame:
    """Return the distinct normalized, non-blank email addresses for the given student records.

    The output columns are ``student_id, address, known_since``. ``known_since`` is the earliest
    entry date among the records linked to the address, i.e. the first run date on which it applies.
    Parent and contact addresses are unioned rather than joined to avoid a per-student cross product.
    """
    students_with_id = students.filter(all_not_null("student_id"))
    parent_emails = students_with_id.filter(is_not_blank("parent_email")).select(
        "student_id", normalize_text("parent_email").alias("address"), "enter_date"
    )
    contact_emails = filter_mail_contacts(contacts, rules).select(
        "student_id",
        normalize_text("email").alias("address"),
        lit(True).alias("is_contact"),
    )
    first_entries = students_with_id.groupBy("student_id").agg(
        F.min("enter_date").alias("first_entry")
    )
    known_since = when(col("is_contact"), col("first_entry")).otherwise(
        col("enter_date")
    )
    return (
        parent_emails.unionByName(contact_emails, allowMissingColumns=True)
        .groupBy("student_id", "address")
        .agg(
            F.min("enter_date").alias("enter_date"),
            bool_or("is_contact").alias("is_contact"),
        )
        .join(first_entries, "student_id")
        .select("student_id", "address", known_since.alias("known_since"))
    )
