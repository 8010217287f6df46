"""Declared schemas for the district's tables.

The student information system enforces no key constraints: any column may be null and any row may be duplicated.
Its timestamps have no time zone and are read as UTC.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SCHEMAS = {
    "students": (
        "student_id bigint, school_id bigint, student_no bigint, last_name string, "
        "first_name string, birth_ts timestamp, grade int, corr_lang string, "
        "home_lang string, fluency string, parent_email string, counselor_no bigint, "
        "status_tag string, program string, enter_date date, leave_date date, "
        "days_absent int, days_enrolled int, days_present int, deleted int"
    ),
    "contacts": (
        "student_id bigint, email string, notify string, is_primary string, lives_with string, "
        "relation string, notify_pref int, deleted int"
    ),
    "enrollments": (
        "student_id bigint, school_id bigint, student_no bigint, school_year int, "
        "enter_date date, leave_date date, deleted int"
    ),
    "attendance": (
        "entry_id bigint, school_id bigint, student_no bigint, day_no int, att_date date, "
        "all_day string, p0 string, p1 string, p2 string, p3 string, p4 string, p5 string, "
        "p6 string, teacher_no bigint, deleted int, recorded_at timestamp"
    ),
    "calendar": "school_id bigint, day_no int, cal_date date, holiday string, bell string",
    "absence_codes": "school_id bigint, code string, title string, attended int, deleted int",
    "code_map": "sheet_row bigint, code string, title string, attended int, code_type int",
    "schools": "school_id bigint, school_name string",
    "staff": "school_id bigint, staff_no bigint, staff_name string",
    "code_lookup": "table_code string, field_code string, code string, description string",
    "cohort_schedule": "weekday int, school_id bigint, layout string",
    "templates": "template_name string, layout string, lang bigint, body string",
}

# Identifies one student at one school. ``student_id`` identifies the student across schools.
STUDENT_SCHOOL_KEY = ["school_id", "student_no"]
# The same key reordered for large joins and windows, which sort much faster with the high-cardinality column first.
STUDENT_SCHOOL_JOIN_KEY = ["student_no", "school_id"]
# Attendance rows with the same school, student and day number are versions of the same record.
STUDENT_DAY_KEY = [*STUDENT_SCHOOL_KEY, "day_no"]

# The code columns (cells) of an attendance row. Period 0 is recorded, but neither counted nor displayed.
PERIODS = range(1, 7)
PERIOD_CELLS = [f"p{period}" for period in PERIODS]
COUNTED_CELLS = ["all_day", *PERIOD_CELLS]
ALL_CELLS = ["all_day", "p0", *PERIOD_CELLS]
# Maps each counted cell to its slot name in the bell schedule.
CELL_TO_SLOT = {"all_day": "AL"} | {f"p{period}": str(period) for period in PERIODS}


class SchemaError(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


def validate_schema(name: str, actual: StructType, expected: StructType) -> None:
    """Raise a ``SchemaError`` listing every expected column that is missing or has the wrong type."""

    def get_column_types(schema: StructType) -> dict[str, str]:
        return {
            f.name.lower(): f.dataType.simpleString().removesuffix("_ntz")
            for f in schema
        }

    actual_types = get_column_types(actual)
    mismatches = [
        f"{column} should be {dtype} but is {actual_types.get(column, 'missing')}"
        for column, dtype in get_column_types(expected).items()
        if actual_types.get(column) != dtype
    ]
    if mismatches:
        raise SchemaError(f"table {name}: {'; '.join(mismatches)}")


def get_declared_schema(name: str) -> StructType:
    """Return the declared schema of a district table."""
    return StructType.fromDDL(SCHEMAS[name])


def get_schema_ddl(df: DataFrame) -> str:
    """Return the DataFrame's schema as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
