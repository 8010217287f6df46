"""Per-student totals, maintained incrementally as attendance marks are inserted, updated and deleted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    lit,
    struct,
    when,
)

from rollbook.functions.dates import day_partition_bucket
from rollbook.functions.records import is_not_deleted
from rollbook.operators.marks import is_absent, with_absent_codes
from rollbook.operators.ordering import top_ranked_per_key
from rollbook.operators.versions import latest_first_order, get_latest_versions
from rollbook.sources.district import District
from rollbook.sources.schemas import (
    PERIOD_CELLS,
    STUDENT_SCHOOL_KEY,
    STUDENT_SCHOOL_JOIN_KEY,
    STUDENT_DAY_KEY,
)
from rollbook.sources.upsert_table import UpsertTable

MEASURES = ["all_day_absences", "period_absences", "marked_days"]
DAYS_SCHEMA = (
    "school_id bigint, student_no bigint, day_no int, block int, recorded_at timestamp, entry_id bigint, "
    "all_day_absences int, period_absences int, marked_days int"
)
_MEASURES_DDL = ", ".join(f"{measure} bigint" for measure in MEASURES)
TOTALS_SCHEMA = f"school_id bigint, student_no bigint, {_MEASURES_DDL}, blocks array<struct<block int, {_MEASURES_DDL}>>"


class RunningTotals:
    """Maintains two tables: each student-day's current contribution, and one row of totals per student.

    ``days`` is partitioned into blocks of days, and ``totals`` stores a subtotal per block. A batch
    recomputes only the blocks and students it affects. Recomputing instead of applying deltas
    makes batches idempotent and order-independent.

    Totals can be initialized from a ``base``, whose student-days are then read without being copied.
    Any batch later applied to the base must also be applied to this instance.
    """

    def __init__(
        self, district: District, state_dir: str, base: "RunningTotals | None" = None
    ):
        spark = district.spark
        self._district, self._base = district, base
        self.days = UpsertTable(
            spark,
            f"{state_dir}/days",
            DAYS_SCHEMA,
            STUDENT_DAY_KEY,
            latest_first_order(),
            col("block"),
        )
        self.totals = UpsertTable(
            spark, f"{state_dir}/totals", TOTALS_SCHEMA, STUDENT_SCHOOL_KEY
        )

    def start_from_base(self, batch_id: str) -> None:
        """Copy the base's totals as batch ``batch_id`` if no batch has been applied yet."""
        if not self.days.labels() and not self.totals.labels():
            self.totals.upsert(self._base.totals.read(), batch_id)

    def apply(self, attendance: DataFrame, batch_id: str) -> None:
        """Apply a batch of attendance rows, or resume an interrupted batch."""
        if batch_id in self.totals.labels():
            return
        self.days.upsert(
            self._contributions(attendance).withColumn(
                "block", day_partition_bucket("day_no")
            ),
            batch_id,
        )
        recomputed_blocks = (
            self._days_to_recount(batch_id)
            .groupBy(*STUDENT_SCHOOL_JOIN_KEY, "block")
            .agg(*(F.sum(measure).alias(measure) for measure in MEASURES))
            .groupBy(*STUDENT_SCHOOL_JOIN_KEY)
            .agg(collect_list(struct("block", *MEASURES)).alias("recounted"))
        )
        existing_totals = self.totals.lookup(
            self.days.changes(batch_id).select(*STUDENT_SCHOOL_JOIN_KEY).distinct()
        )
        unchanged_blocks = F.filter(
            "blocks",
            lambda subtotal: ~array_contains("recounted.block", subtotal.block),
        )
        zero = lit(0).cast("long")
        self.totals.upsert(
            recomputed_blocks.join(existing_totals, STUDENT_SCHOOL_JOIN_KEY, "left")
            .withColumn(
                "blocks", coalesce(concat("recounted", unchanged_blocks), "recounted")
            )
            .withColumns(
                {
                    name: aggregate(f"blocks.{name}", zero, lambda acc, x: acc + x)
                    for name in MEASURES
                }
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return the current totals for every student."""
        return self.totals.read().drop("blocks")

    def _days_to_recount(self, batch_id: str) -> DataFrame:
        """Return the current student-days for the students and blocks affected by a batch."""
        group_key = [*STUDENT_SCHOOL_JOIN_KEY, "block"]
        own_days = self.days.touched_by(batch_id, group_key)
        if self._base is None:
            return own_days
        base_days = self._base.days.touched_by_other(self.days, batch_id, group_key)
        combined = own_days.withColumn("is_own", lit(True)).unionByName(
            base_days.withColumn("is_own", lit(False))
        )
        return top_ranked_per_key(
            combined, STUDENT_DAY_KEY, [*latest_first_order(), desc("is_own")]
        )

    def _contributions(self, attendance: DataFrame) -> DataFrame:
        rules = self._district.rules
        amounts = [
            is_absent("all_day", rules.all_day_exempt).cast("int"),
            sum(
                is_absent(cell, rules.class_exempt).cast("int") for cell in PERIOD_CELLS
            ),
            lit(1),
        ]
        # Keep a deleted day as an all-zero tombstone so that an older version cannot restore it.
        measure_columns = [
            when(is_not_deleted(), amount).otherwise(0).alias(measure)
            for measure, amount in zip(MEASURES, amounts, strict=True)
        ]
        return get_latest_versions(
            with_absent_codes(attendance, self._district.absence_codes), measure_columns
        )
