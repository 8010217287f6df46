"""Jobs that link students by shared parent and contact email addresses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    lit,
    size,
)

from rollbook.config import BusinessRules
from rollbook.functions.records import all_not_null, is_not_deleted
from rollbook.functions.text import normalize_text
from rollbook.operators.components import connected_components
from rollbook.operators.marks import absences
from rollbook.sources.district import District
from rollbook.sources.schemas import STUDENT_SCHOOL_KEY
from rollbook.sources.storage import checkpointed


def _with_normalized_address(df: DataFrame, email_col: str) -> DataFrame:
    return (
        df.filter(is_not_deleted() & all_not_null("student_id"))
        .withColumn("address", normalize_text(email_col))
        .filter(col(email_col).contains("@"))
    )


def _get_shared_addresses(
    student_addresses: DataFrame, rules: BusinessRules
) -> DataFrame:
    """Return addresses shared by multiple students, with their ``home_size`` and ``lowest_id``.

    Students are counted rather than collected, so a skewed key (such as a placeholder address on
    a third of all records) costs no more than any other and is filtered out before any join.
    """
    return (
        student_addresses.groupBy("address")
        .agg(
            count_distinct("student_id").alias("home_size"),
            F.min("student_id").alias("lowest_id"),
        )
        .filter(col("home_size").between(2, rules.largest_home))
    )


def family_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group students into families using connected components over shared email addresses.

    ``family_id`` is the lowest student ID in the component. An unlinked student is a family of one.
    """
    district = District(spark, data_dir)
    students = district.students.filter(is_not_deleted() & all_not_null("student_id"))
    students = students.select("student_id").distinct()
    parents = _with_normalized_address(district.students, "parent_email").select(
        "student_id", "address"
    )
    contacts = _with_normalized_address(district.contacts, "email").select(
        "student_id", "address"
    )
    student_addresses = parents.union(
        contacts.join(students, "student_id", "left_semi")
    ).distinct()
    # Linking each student to the household's lowest ID gives the same components as all-pairs edges.
    edges = student_addresses.join(
        _get_shared_addresses(student_addresses, district.rules), "address"
    ).select(col("student_id").alias("node"), col("lowest_id").alias("neighbour"))
    members = checkpointed(
        connected_components(edges).withColumnRenamed("node", "student_id")
    )
    families = members.groupBy("component").agg(
        F.min("student_id").alias("family_id"), count("*").alias("family_size")
    )
    return students.join(
        members.join(families, "component"), "student_id", "left"
    ).select(
        "student_id",
        coalesce("family_id", "student_id").alias("family_id"),
        coalesce("family_size", lit(1)).alias("family_size"),
    )


def sibling_absence_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dates on which multiple students in a household were absent, across all schools."""
    district = District(spark, data_dir)
    student_addresses = _with_normalized_address(district.students, "parent_email")
    student_addresses = student_addresses.select(
        "address", "student_id", *STUDENT_SCHOOL_KEY
    ).distinct()
    # A household has at most ``largest_home`` students, which bounds both collected sets.
    student_count, school_count = (
        size(collect_set(c)).cast("bigint") for c in ("student_id", "school_id")
    )
    return (
        student_addresses.join(
            _get_shared_addresses(student_addresses, district.rules), "address"
        )
        .join(absences(district), STUDENT_SCHOOL_KEY)
        .groupBy("address", "att_date", "home_size")
        .agg(student_count.alias("absent_students"), school_count.alias("school_count"))
        .filter(col("absent_students") >= 2)
    )
