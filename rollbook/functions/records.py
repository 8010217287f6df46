"""Row predicates for the district's tables. A null value never satisfies a predicate."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull, upper, xxhash64

from rollbook.config import BusinessRules
from rollbook.functions.text import as_code, is_blank


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions)


def all_not_null(*columns: str) -> Column:
    """Check that all the columns are non-null."""
    return reduce(operator.and_, (col(column).isNotNull() for column in columns))


def is_not_in(value: Column, excluded: Sequence) -> Column:
    """Check that the value is non-null and not in ``excluded``."""
    return value.isNotNull() & ~value.isin(list(excluded))


def is_not_deleted() -> Column:
    """Check that the row has not been soft-deleted."""
    return col("deleted") == 0


def is_active(rules: BusinessRules) -> Column:
    """Check that the student record has a blank status tag and belongs to an eligible school."""
    has_blank_status = is_blank("status_tag")
    if not rules.eligible_schools:
        return has_blank_status
    return has_blank_status & col("school_id").isin(list(rules.eligible_schools))


def is_in_regular_class(rules: BusinessRules) -> Column:
    """Check that the student is not in an excluded grade or program."""
    is_regular_grade = is_not_in(col("grade"), rules.excluded_grades)
    return is_regular_grade & is_not_in(as_code("program"), rules.excluded_programs)


def has_enrollment_started(run_date: Column) -> Column:
    """Check that the student's enrollment started on or before the run date."""
    return col("enter_date") <= run_date


def is_eligible(rules: BusinessRules, run_date: Column) -> Column:
    """Check that the student record is eligible for a report on the run date."""
    return (
        is_not_deleted()
        & is_active(rules)
        & is_in_regular_class(rules)
        & has_enrollment_started(run_date)
    )


def is_eligible_contact(rules: BusinessRules) -> Column:
    """Check that the contact is responsible for the student, has an allowed relation and has not opted out."""
    is_responsible = (as_code("is_primary") == "Y") | (as_code("lives_with") == "Y")
    has_allowed_relation = is_not_in(as_code("relation"), rules.excluded_relations)
    is_subscribed = as_code("notify").isin("", "Y") & (col("notify_pref") != 0)
    return is_not_deleted() & is_responsible & has_allowed_relation & is_subscribed


def is_valid_email(address: Column) -> Column:
    """Check that a normalized address has one ``@`` with text on both sides, no spaces, and is not a placeholder."""
    return address.rlike(r"\A[^@ ]+@[^@ ]+\z") & ~address.endswith(".invalid")


def is_school_day() -> Column:
    """Check that the calendar row is not a weekend, break or closure."""
    return is_blank("holiday")


def is_scheduled(bell_schedule: Column | str, slot: Column | str) -> Column:
    """Check that the slot is in the bell schedule. A blank schedule matches every slot, including ``AL``."""
    return is_blank(bell_schedule) | upper(bell_schedule).contains(slot)


def content_hash(*columns: str) -> Column:
    """Return a null-aware hash of the columns. Null flags are included because Spark's hash skips nulls."""
    return xxhash64(*columns, *(isnull(column) for column in columns))
