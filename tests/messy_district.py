"""Generate a small random district with frequent data quality issues and edge cases.

All names, addresses and corrupted values are synthetic. Values are drawn from small pools, so
duplicate keys, overlapping intervals and tied timestamps are far more common than in real records.
"""

import random
from datetime import date, datetime, time, timedelta

from rollbook.sources.schemas import ALL_CELLS

SCHOOL_IDS = [16, 16, 16, 2, 11, 301, 99]
FIRST_DAY, DAYS = date(2024, 3, 20), 80
DATES_NEAR_RUN_DATE = [
    date(2024, 5, day) for day in (20, 21, 22, 27, 28, 28, 29, 30, 31)
]
ATTENDANCE_CODES = [
    *"AAAAIIEMNTTUFSZ",
    "a",
    "A ",
    "t",
    "n ",
    " A",
    "Ä",
    "\u00a0",
    'said "ill",\nthen rang',
    "\\",
]
BLANKS = ["", "", " ", "  "]
NAMES = [
    "Ana",
    "ana ",
    "Anna",
    "Hanna",
    "Añá",
    "An",
    "李",
    "李明",
    '<b>O\'Neil & "Co"',
    "{{MGU}}",
    " ",
]
LONG_NAMES = [
    "Maximiliana Theodora",
    "Maximilana Theodorra",
    "aximiliana Theodor",
    "Maximiliana Theo",
]
INVALID_EMAILS = [
    "",
    " ",
    "nobody",
    "@example.org",
    "a@b@example.org",
    "a b@example.org",
    "x@no.invalid",
]
LANGUAGE_CODES = [
    "00",
    "01",
    " 01",
    "1",
    "03 ",
    "+3",
    "-1",
    "1.5",
    "ES",
    "",
    " ",
    "1\n",
    "9" * 25,
]


class _MessyDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def spoiled(
        self, rows: list[dict], required_columns: tuple[str, ...] = ()
    ) -> list[dict]:
        """Inject nulls and duplicate rows, then return the rows in random order."""
        rows = [
            {
                name: value
                for name, value in row.items()
                if name in required_columns or self.random.random() > 0.03
            }
            for row in rows
        ]
        rows += self.random.sample(rows, len(rows) // 12)
        return self.random.sample(rows, len(rows))

    def day(self) -> date:
        if self.random.random() < 0.3:
            return self.pick(DATES_NEAR_RUN_DATE)
        return FIRST_DAY + timedelta(days=self.random.randrange(-5, DAYS))

    def stay(self) -> dict:
        student_no = self.random.randrange(12)
        student_id = 100 + student_no * 3 + self.pick([0, 0, 0, 1, 2])
        return {
            "student_id": student_id,
            "school_id": self.pick(SCHOOL_IDS),
            "student_no": student_no,
        }

    def deleted(self) -> int:
        return self.pick([0] * 12 + [1, 1, 2])

    def address(self) -> str:
        valid_email = f"home{self.random.randrange(70)}@example.org"
        invalid_emails = [
            "office@school.invalid",
            *INVALID_EMAILS[:3],
            self.pick(INVALID_EMAILS),
        ]
        return self.pick([valid_email, f" {valid_email.upper()} ", *invalid_emails])

    def student(self) -> dict:
        return self.stay() | {
            "last_name": self.pick(["Sol", "SOL ", "Lu\nna", ""]),
            "first_name": self.pick(NAMES + LONG_NAMES),
            "birth_ts": datetime(2012, 3, self.pick([1, 2]), self.pick([0, 23])),
            "grade": self.pick([3, 5, 6, 6, 9, 9, 12, -2, 17]),
            "corr_lang": self.pick(LANGUAGE_CODES),
            "home_lang": self.pick(LANGUAGE_CODES),
            "fluency": self.pick(["E", "e ", "T", "X", ""]),
            "parent_email": self.address(),
            "counselor_no": self.random.randrange(4),
            "status_tag": self.pick(BLANKS * 3 + ["I", "p "]),
            "program": self.pick(BLANKS * 3 + ["D", "K", "n "]),
            "enter_date": self.pick([FIRST_DAY, self.day()]),
            "leave_date": self.pick([None, None, self.day()]),
            "days_absent": self.random.randrange(12),
            "days_enrolled": self.pick([0, 40, 41, 42, 43, 44]),
            "days_present": 30,
            "deleted": self.deleted(),
        }

    def contact(self) -> dict:
        flags = {
            name: self.pick(["Y", "Y", "y ", "N", ""])
            for name in ("notify", "is_primary", "lives_with")
        }
        return flags | {
            "student_id": self.random.randrange(104, 140),
            "email": self.address(),
            "relation": self.pick(["10", "10", "11", "", "23 ", "99"]),
            "notify_pref": self.pick([0, 1, 1, 2, 3]),
            "deleted": self.deleted(),
        }

    def enrollment(self) -> dict:
        return self.stay() | {
            "school_year": self.pick([2023] * 6 + [2022, 2022, 2020]),
            "enter_date": self.pick([FIRST_DAY, self.day()]),
            "leave_date": self.pick([None, self.day(), self.day()]),
            "deleted": self.deleted(),
        }

    def day_number(self, day: date) -> int:
        return (day - FIRST_DAY).days - 3 + self.pick([0] * 15 + [1, -64])

    def save(self, entry_id: int) -> dict:
        day = self.day()
        recorded_at = datetime.combine(day, time()) + timedelta(
            days=self.pick([0, 0, 0, 1, 3, 3, 8, 30, -2]),
            hours=self.pick([0, 9, 9, 24]),
            microseconds=self.pick([0, 0, 0, 1, -1, 1_500_000]),
        )
        cells = {
            cell: self.pick(self.pick([ATTENDANCE_CODES, BLANKS, BLANKS]))
            for cell in ALL_CELLS
        }
        return (
            self.stay()
            | cells
            | {
                "entry_id": entry_id,
                "day_no": self.day_number(day),
                "att_date": self.pick(
                    [day] * 60 + [day.replace(year=2042), day.replace(year=2004)]
                ),
                "all_day": self.pick(
                    self.pick([ATTENDANCE_CODES, ATTENDANCE_CODES, BLANKS])
                ),
                "teacher_no": self.random.randrange(5),
                "deleted": self.deleted(),
                "recorded_at": recorded_at,
            }
        )

    def calendar_row(self, school_id: int, offset: int) -> dict:
        day = FIRST_DAY + timedelta(days=offset)
        return {
            "school_id": school_id,
            "day_no": self.day_number(day),
            "cal_date": day,
            "holiday": "@" if day.weekday() > 4 else self.pick(BLANKS * 3 + ["#"]),
            "bell": self.pick([*BLANKS, "0135", "246", "123456", "al2"]),
        }

    def tables(self) -> dict[str, list[dict]]:
        pick, school_ids = self.pick, [16, 2, 11, 301]
        offsets = [*range(DAYS), *self.random.sample(range(DAYS), 12)]
        absence_codes = [
            {
                "school_id": school_id,
                "code": code,
                "title": pick(["One", "one", "Two "]),
                "attended": pick(
                    [0, 0, 0, 0, 1] if code in "AIEMNU" else [1, 1, 0, -1]
                ),
                "deleted": self.deleted(),
            }
            for school_id in school_ids
            for code in [*"AIEMNTUF", *self.random.sample([*ATTENDANCE_CODES, ""], 3)]
        ]
        code_map_rows = [
            {
                "code": code,
                "title": pick([f"Means {code}", 'a, "b"\r\nc', " x ", "", None]),
            }
            | {
                "attended": pick([0, 0, 1, None]),
                "code_type": pick([1, 1, 2, 4, 5, None]),
            }
            for code in [*"IEMNTUUF", "t", "a", "", " ", "  ", None]
        ]
        code_map_rows.insert(
            0, {"code": "A", "title": "Away", "attended": 0, "code_type": 1}
        )
        lookups = [
            {
                "table_code": pick(["STU", "STU", "stu ", "CON"]),
                "field_code": field,
                "code": code,
            }
            | {"description": pick(["first", "Second", "é"])}
            for field, codes in {
                "LF": "ETT",
                "lf ": "e",
                "HL": ["00", "01"],
                "SP": "DK",
            }.items()
            for code in codes
        ]
        staff = [
            {
                "school_id": school_id,
                "staff_no": staff_no,
                "staff_name": pick(["Kim", "kim", "Lee"]),
            }
            for school_id in school_ids
            for staff_no in (1, 2, 2)
        ]
        body = "{{MGU}} {{student.first_name}}{{ln}} {{{cl}}} {{d5_aL}} {{d5_al}} {{ id }} 5% {{codes_used}}"
        return {
            "students": self.spoiled([self.student() for _ in range(110)]),
            "contacts": self.spoiled([self.contact() for _ in range(110)]),
            "enrollments": self.spoiled([self.enrollment() for _ in range(220)])
            + [self.stay() | {"school_year": 2024, "deleted": 1}],
            "attendance": self.spoiled(
                [self.save(n) for n in range(2500)], ("entry_id", "recorded_at")
            ),
            "calendar": self.spoiled(
                [self.calendar_row(s, n) for s in school_ids for n in offsets]
            ),
            "absence_codes": self.spoiled(absence_codes),
            "code_map": [
                row | {"sheet_row": row_number}
                for row_number, row in enumerate(code_map_rows, 2)
            ],
            "schools": [
                {"school_id": s, "school_name": pick(["North", "South", None])}
                for s in (16, 2, 2, 301)
            ],
            "staff": self.spoiled(staff),
            "code_lookup": self.spoiled(lookups),
            "cohort_schedule": [
                {"weekday": weekday, "school_id": school_id, "layout": layout}
                for weekday, school_id, layout in [
                    (1, 16, "secondary"),
                    (1, 301, "secondary"),
                    (1, 99, "secondary"),
                    (2, 2, "elementary"),
                    (3, 11, "unknown"),
                    (3, 16, "elementary"),
                    (6, 16, "secondary"),
                ]
            ],
            "templates": [
                {"template_name": name, "layout": layout, "lang": lang, "body": text}
                for name, layout, lang, text in [
                    (
                        "secondary",
                        "secondary",
                        None,
                        body + "{{d4_p2}}{{d4_p2_bg}} {{unsub_link}}",
                    ),
                    ("secondary_1", "secondary", 1, "¡" + body),
                    ("secondary_1_copy", "secondary", 1, "never chosen"),
                    (
                        "elementary",
                        "elementary",
                        None,
                        "{{d1_date}}{{num_all_day_abs}}\n",
                    ),
                    ("elementary_3", "elementary", 3, ""),
                ]
            ],
        }


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all twelve tables, keyed by table name."""
    return _MessyDataGenerator(seed).tables()
