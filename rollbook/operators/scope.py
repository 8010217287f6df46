"""Job scopes: the schools and run dates that a job covers.

The report operators take a scope and key their results by ``run_date``, so multiple run dates
are computed in a single pass over the tables.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, weekday

from rollbook.functions.dates import date_array
from rollbook.sources.district import District

MAX_LISTED_SCHOOLS = 1000

Schools = Sequence[int] | None


def consecutive_dates(first: date, days: int) -> list[date]:
    """Return ``days`` consecutive calendar dates, starting with ``first``."""
    return [first + timedelta(days=offset) for offset in range(days)]


@dataclass(frozen=True)
class SingleRun:
    """Scope of one run date for the given schools, or for all schools if ``schools`` is None."""

    run_date: date
    schools: Schools = None

    @property
    def run_dates(self) -> list[date]:
        return [self.run_date]

    def restrict(self, df: DataFrame) -> DataFrame:
        """Filter to the schools in scope."""
        if self.schools is None:
            return df
        return df.filter(col("school_id").isin(list(self.schools)))

    def per_run(self, df: DataFrame) -> DataFrame:
        """Filter to the schools in scope and add ``run_date``."""
        return self.restrict(df).withColumn("run_date", lit(self.run_date))


@dataclass(frozen=True)
class ScheduledRuns:
    """Scope of any number of run dates, each covering the schools scheduled for its weekday."""

    schedule: DataFrame
    run_dates: Sequence[date]

    @cached_property
    def due(self) -> DataFrame:
        """One row per run date and scheduled school: ``run_date, school_id, layout``."""
        dates = date_array(sorted(set(self.run_dates)))
        return (
            self.schedule.withColumn("run_date", explode(dates))
            .filter(weekday("run_date") == col("weekday"))
            .select("run_date", "school_id", "layout")
        )

    def restrict(self, df: DataFrame) -> DataFrame:
        """Filter to the schools scheduled on any of the run dates."""
        return df.join(self.due, "school_id", "left_semi")

    def per_run(self, df: DataFrame) -> DataFrame:
        """Repeat each row for every date on which its school is scheduled, and add ``run_date``."""
        return df.join(self.due.drop("layout"), "school_id")

    def with_layout(self, df: DataFrame) -> DataFrame:
        """Add the scheduled ``layout`` for each row's school and run date."""
        return df.join(self.due, ["run_date", "school_id"])


Scope = SingleRun | ScheduledRuns


def resolve_cohort_scope(district: District, run_date: date) -> Scope:
    """Return the scope for the schools scheduled on one run date.

    A typical cohort is collected into a literal list, which enables predicate pushdown and prunes
    tables partitioned by school. A larger cohort remains a DataFrame and is applied with a join.
    """
    scheduled = ScheduledRuns(district.cohort_schedule, [run_date])
    school_rows = scheduled.due.take(MAX_LISTED_SCHOOLS + 1)
    if len(school_rows) > MAX_LISTED_SCHOOLS:
        return scheduled
    return SingleRun(run_date, sorted(row.school_id for row in school_rows))


def load_cohort(
    spark: SparkSession, data_dir: str, run_date: date, schools: Schools = None
) -> tuple[District, Scope]:
    """Return the district's tables and a scope for ``schools``, defaulting to the scheduled schools."""
    district = District(spark, data_dir)
    return district, (
        resolve_cohort_scope(district, run_date)
        if schools is None
        else SingleRun(run_date, schools)
    )


def load_schools(
    spark: SparkSession, data_dir: str, run_date: date, schools: Schools
) -> tuple[District, Scope]:
    """Return the district's tables and a scope for ``schools``, or for all schools if it is None."""
    return District(spark, data_dir), SingleRun(run_date, schools)
