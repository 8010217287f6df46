"""Class period jobs: which periods students miss, when, and in what combinations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bit_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    getbit,
    lit,
    map_from_entries,
    map_keys,
    sequence,
    struct,
    try_element_at,
    weekday,
    when,
)

from rollbook.functions.records import any_of, is_not_deleted
from rollbook.functions.text import as_code, code_or_null
from rollbook.operators.marks import (
    has_no_all_day_mark,
    filter_valid_attendance,
    unpivot_coded_cells,
    is_absent,
    aggregate_school_codes,
    with_absent_codes,
)
from rollbook.operators.school_days import count_scheduled_cells_by_date
from rollbook.sources.district import District
from rollbook.sources.schemas import (
    COUNTED_CELLS,
    PERIOD_CELLS,
    PERIODS,
    CELL_TO_SLOT,
    STUDENT_SCHOOL_KEY,
)

# A set of periods is encoded as a bitmask in which bit ``p`` represents period ``p``.
ALL_PERIODS_MASK = sum(1 << period for period in PERIODS)


def _build_period_mask(conditions: list[Column]) -> Column:
    pairs = zip(PERIODS, conditions, strict=True)
    return sum(when(condition, 1 << period).otherwise(0) for period, condition in pairs)


def _aggregate_partial_days(district: District, **period_masks: Column) -> DataFrame:
    """Aggregate each period mask with bitwise OR per student, school and date.

    Only rows without an all-day mark are included. Days on which every mask is zero are dropped.
    """
    attendance = filter_valid_attendance(district.attendance).filter(
        has_no_all_day_mark()
    )
    return (
        with_absent_codes(attendance, district.absence_codes)
        .groupBy(*STUDENT_SCHOOL_KEY, "att_date")
        .agg(*[bit_or(mask).alias(name) for name, mask in period_masks.items()])
        .filter(any_of(col(name) != 0 for name in period_masks))
    )


def period_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot attendance marks to one row per record version and non-blank cell.

    ``attended`` comes from the school's code definition, and ``scheduled`` indicates whether the period
    was scheduled that day. Redelivered rows are deduplicated before the unpivot increases the row count.
    """
    district = District(spark, data_dir)
    id_columns = ["entry_id", *STUDENT_SCHOOL_KEY, "att_date"]
    slot_exprs = [
        when(col(f"meets_{cell}") > 0, slot) for cell, slot in CELL_TO_SLOT.items()
    ]
    slots = count_scheduled_cells_by_date(district.calendar).select(
        "school_id", "att_date", array(*slot_exprs).alias("met")
    )
    versions = (
        district.attendance.filter(is_not_deleted())
        .select(*id_columns, *COUNTED_CELLS)
        .distinct()
    )
    is_scheduled = coalesce(array_contains("met", col("slot")), lit(False))
    return (
        unpivot_coded_cells(
            versions.join(slots, ["school_id", "att_date"], "left"),
            [*id_columns, "met"],
        )
        .join(
            aggregate_school_codes(district.absence_codes),
            ["school_id", "code"],
            "left",
        )
        .select(
            "entry_id",
            "slot",
            *STUDENT_SCHOOL_KEY,
            "att_date",
            "code",
            "attended",
            is_scheduled.alias("scheduled"),
        )
    )


def period_absence_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count class absences and tardies per school, weekday and period, excluding rows with an all-day mark."""
    district = District(spark, data_dir)
    rules = district.rules
    partial_days = _aggregate_partial_days(
        district,
        missed=_build_period_mask(
            [is_absent(cell, rules.class_exempt) for cell in PERIOD_CELLS]
        ),
        tardy=_build_period_mask(
            [as_code(cell) == rules.tardy_code for cell in PERIOD_CELLS]
        ),
    )
    is_missed, is_tardy = (
        getbit(name, "period_no") == 1 for name in ("missed", "tardy")
    )
    return (
        partial_days.withColumn("period_no", explode(lit(list(PERIODS))))
        .filter(is_missed | is_tardy)
        .groupBy("school_id", weekday("att_date").alias("weekday"), "period_no")
        .agg(
            count_if(is_missed).alias("missed"),
            count_if(is_tardy).alias("tardy"),
            count_distinct(when(is_missed, col("student_no"))).alias(
                "students_missing"
            ),
        )
    )


def frequent_day_patterns(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.0015
) -> DataFrame:
    """Find frequent patterns across a day's seven attendance cells, such as ``-|T|-|-|-|-|-``.

    Rows are grouped by raw value first, so only the few distinct combinations are normalized. Partial
    aggregation makes this as cheap as an approximate sketch, so ``estimated_rows`` is an exact count.
    """
    normalized_cells = [
        coalesce(code_or_null(cell), lit("-")) for cell in COUNTED_CELLS
    ]
    attendance = District(spark, data_dir).attendance.filter(is_not_deleted())
    return (
        attendance.groupBy(*COUNTED_CELLS)
        .count()
        .groupBy(concat_ws("|", *normalized_cells).alias("pattern"))
        .agg(F.sum("count").alias("estimated_rows"))
        .filter(
            col("estimated_rows") >= attendance.agg(count("*")).scalar() * min_share
        )
    )


def missed_period_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support_percent: int = 1,
    min_confidence_percent: int = 30,
) -> DataFrame:
    """Mine association rules such as "students who miss periods 4 and 5 also miss period 6".

    A basket is the set of periods that a student missed on a day they attended school. There are
    only 63 possible baskets, so the support of every itemset can be derived from the basket counts
    without iterative mining.
    """
    missed_mask = _build_period_mask([is_absent(cell) for cell in PERIOD_CELLS])
    basket_counts = (
        _aggregate_partial_days(District(spark, data_dir), missed=missed_mask)
        .groupBy("missed")
        .count()
    )
    itemsets = explode(sequence(lit(0), lit(ALL_PERIODS_MASK)))
    support_counts = (
        basket_counts.withColumn("periods", itemsets)
        .filter(col("missed").bitwiseAND(col("periods")) == col("periods"))
        .groupBy("periods")
        .agg(F.sum("count").alias("baskets"))
        .agg(
            map_from_entries(collect_list(struct("periods", "baskets"))).alias(
                "support"
            )
        )
    )

    def get_support(itemset: Column) -> Column:
        return try_element_at("support", itemset)

    antecedent = col("given")
    consequent = expr("shiftleft(1, then_period)")
    rule_support = get_support(antecedent.bitwiseOR(consequent))
    total_baskets = get_support(lit(0))
    period_digits = [
        when(getbit(antecedent, lit(period)) == 1, str(period)) for period in PERIODS
    ]
    return (
        support_counts.withColumn("given", explode(map_keys("support")))
        .withColumn("then_period", explode(lit(list(PERIODS))))
        .filter((antecedent != 0) & (antecedent.bitwiseAND(consequent) == 0))
        .filter(rule_support * 100 >= total_baskets * min_support_percent)
        .filter(rule_support * 100 >= get_support(antecedent) * min_confidence_percent)
        .select(
            concat_ws("", *period_digits).alias("given_periods"),
            "then_period",
            rule_support.alias("baskets"),
            (rule_support / get_support(antecedent)).alias("confidence"),
            (
                rule_support
                / get_support(antecedent)
                / (get_support(consequent) / total_baskets)
            ).alias("lift"),
        )
    )
