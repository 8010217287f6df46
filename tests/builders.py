"""Test row builders with overridable defaults. All names and addresses are fictional."""

from datetime import date, datetime, time, timedelta
from itertools import count

MONDAY = date(2024, 1, 22)
SCHOOL_ID = 16

# code, title, attended, code type
ATTENDANCE_CODES = [
    ("A", "Unverified", 0, 1),
    ("I", "Illness", 0, 4),
    ("E", "Excused", 0, 2),
    ("M", "Medical", 0, 5),
    ("N", "No show", 0, 1),
    ("T", "Tardy", 1, 2),
    ("F", "Field trip", 1, 4),
    ("S", "Study", 1, 5),
    ("O", "Office", 1, 6),
]

_entry_ids = count(1)


def january(day: int) -> date:
    return date(2024, 1, day)


def day_number(day: date) -> int:
    return (day - MONDAY).days + 1


def _make_enrollment_fields(number: int) -> dict:
    return {
        "student_id": number,
        "school_id": SCHOOL_ID,
        "student_no": number,
        "deleted": 0,
    }


def student(number: int, **overrides) -> dict:
    demographics = {
        "last_name": "Doe",
        "first_name": f"Child {number}",
        "birth_ts": datetime(2010, 1, 1),
    }
    placement = {
        "grade": 9,
        "status_tag": "",
        "program": "",
        "home_lang": "00",
        "enter_date": MONDAY,
    }
    return (
        _make_enrollment_fields(number)
        | demographics
        | placement
        | {"parent_email": f"home{number}@example.org"}
        | overrides
    )


def contact(number: int, email: str, **overrides) -> dict:
    flags = {
        "notify": "Y",
        "is_primary": "Y",
        "relation": "10",
        "notify_pref": 1,
        "deleted": 0,
    }
    return {"student_id": number, "email": email} | flags | overrides


def enrollment(
    number: int, first: date = MONDAY, last: date | None = None, **overrides
) -> dict:
    return (
        _make_enrollment_fields(number)
        | {"school_year": 2023, "enter_date": first, "leave_date": last}
        | overrides
    )


def make_attendance_row(
    number: int, day: date, all_day: str | None = None, **overrides
) -> dict:
    version_fields = {
        "entry_id": next(_entry_ids),
        "recorded_at": datetime.combine(day, time(9)),
    }
    return (
        _make_enrollment_fields(number)
        | version_fields
        | {"day_no": day_number(day), "att_date": day, "all_day": all_day}
        | overrides
    )


def list_weekdays(first: date, last: date) -> list[date]:
    days = (first + timedelta(days=offset) for offset in range((last - first).days + 1))
    return [day for day in days if day.weekday() < 5]


def make_calendar_row(day: date, **overrides) -> dict:
    return {
        "school_id": SCHOOL_ID,
        "day_no": day_number(day),
        "cal_date": day,
        "holiday": "",
        "bell": "",
    } | overrides


def make_school_tables(
    first: date = MONDAY,
    last: date = january(31),
    schools: tuple[int, ...] = (SCHOOL_ID,),
) -> dict:
    """Build the calendar, code, schedule and template tables for schools scheduled on Tuesdays."""
    return {
        "calendar": [
            make_calendar_row(day, school_id=school)
            for school in schools
            for day in list_weekdays(first, last)
        ],
        "absence_codes": [
            {
                "school_id": school,
                "code": code,
                "title": title,
                "attended": attended,
                "deleted": 0,
            }
            for school in schools
            for code, title, attended, _ in ATTENDANCE_CODES
        ],
        "code_map": [
            {
                "sheet_row": row,
                "code": code,
                "title": title,
                "attended": attended,
                "code_type": code_type,
            }
            for row, (code, title, attended, code_type) in enumerate(
                ATTENDANCE_CODES, 2
            )
        ],
        "cohort_schedule": [
            {"weekday": 1, "school_id": school, "layout": "secondary"}
            for school in schools
        ],
        "templates": [
            {
                "template_name": "plain",
                "layout": "secondary",
                "body": "{{fn}}: {{num_all_day_abs}}",
            }
        ],
    }
