"""District business rules and execution settings.

Every field can be overridden per session as ``spark.rollbook.<field>``. Lists are comma-separated:
``--conf spark.rollbook.anchor_school=12 --conf spark.rollbook.excluded_programs=K,N,H``.
"""

from dataclasses import dataclass, fields
from datetime import date
from typing import Self, get_args, get_origin

from pyspark.sql import SparkSession

CONF_PREFIX = "spark.rollbook."

# Reporting date used when the caller does not provide one. The CLI defaults to today instead.
DEFAULT_RUN_DATE = date(2024, 5, 28)


def _parse_conf_value(raw_value: str, field_type: type) -> object:
    if get_origin(field_type) is tuple:
        item_type = get_args(field_type)[0]
        return tuple(
            item_type(part.strip()) for part in raw_value.split(",") if part.strip()
        )
    return field_type(raw_value)


class _SessionSettings:
    @classmethod
    def of(cls, spark: SparkSession) -> Self:
        """Load settings from the Spark session config, falling back to the defaults."""
        overrides = {
            field: spark.conf.get(CONF_PREFIX + field.name, None)
            for field in fields(cls)
        }
        return cls(
            **{
                f.name: _parse_conf_value(value, f.type)
                for f, value in overrides.items()
                if value is not None
            }
        )


@dataclass(frozen=True)
class BusinessRules(_SessionSettings):
    """District rules for attendance counting, recipient eligibility and message content."""

    # Report eligibility. An empty eligible_schools includes all schools.
    eligible_schools: tuple[int, ...] = ()
    excluded_grades: tuple[int, ...] = (-2, 14, 17, 18)
    excluded_programs: tuple[str, ...] = ("K", "N")
    excluded_relations: tuple[str, ...] = ("23", "99")
    counselor_min_grade: int = 6

    # Attendance codes with a special meaning, in upper case.
    all_day_exempt: tuple[str, ...] = ("N",)
    class_exempt: tuple[str, ...] = ("E", "M")
    excuse_codes: tuple[str, ...] = ("I", "E", "M")
    tardy_code: str = "T"
    unexplained_code: str = "A"
    illness_code: str = "I"

    # The report covers the anchor school's most recent days and bands absences relative to the median.
    anchor_school: int = 16
    report_days: int = 5
    band_floor: int = 3
    band_factor: int = 2

    # An address shared by more students than this is treated as a placeholder rather than a household.
    largest_home: int = 20

    # Message footer. The message id is appended to both links.
    contact_school_text: str = "Please call the office."
    settings_link: str = "https://mail.example/set/"
    unsubscribe_link: str = "https://mail.example/stop/"

    @property
    def day_numbers(self) -> range:
        """The 1-based report day numbers, oldest day first."""
        return range(1, self.report_days + 1)


@dataclass(frozen=True)
class TuningConfig(_SessionSettings):
    """Performance tuning settings. None of them affect results."""

    # Skew threshold: ordered groups of roughly this many rows or more are split across tasks.
    hot_group_rows: int = 1_000_000
    # Target rows per task when repartitioning narrow data with a known row count.
    task_rows: int = 1_000_000
    # Broadcast threshold for narrow tables with a known row count.
    broadcast_rows: int = 1_000_000
    # An upsert table partition is compacted when readers would have to merge more commits than this.
    max_live_commits: int = 12
    # Maximum files per micro-batch. With a trigger interval such as "5 minutes" the stream keeps
    # running; without one it stops after processing the available data.
    files_per_batch: int = 1000
    stream_interval: str = ""
