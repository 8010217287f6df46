"""Read from a student information system that uses abbreviated table and column names."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from rollbook.functions.records import content_hash
from rollbook.operators.versions import VERSION_ORDER, save
from rollbook.sources.database import Database
from rollbook.sources.schemas import STUDENT_DAY_KEY, get_declared_schema

# Source table and column names for each table, with columns in declared schema order.
SHORT_NAMES = {
    "students": (
        "STU",
        "ID SC SN LN FN BD GR CL HL LF PEM CU TG SP ED LD DA DE DP DEL",
    ),
    "contacts": ("CON", "PID EM AN PC LW RL NP DEL"),
    "enrollments": ("ENR", "ID SC SN YR ED LD DEL"),
    "attendance": ("ATT", "SC SN DY DT AL A0 A1 A2 A3 A4 A5 A6 TN DEL"),
    "calendar": ("DAY", "SC DY DT HO BL"),
    "absence_codes": ("ABS", "SC CD TI AD DEL"),
    "schools": ("LOC", "CD NM"),
    "staff": ("TCH", "SC TN TE"),
    "code_lookup": ("COD", "TC FC CD DE"),
}
_JDBC_PARTITION_COLUMNS = {"STU": "ID", "CON": "PID", "ENR": "ID", "ATT": "DY"}


def read_abbreviated(database: Database, name: str) -> DataFrame:
    """Read a source table, renaming and casting its columns to the declared schema. An invalid cast is an error.

    The source stores only the current version of each attendance record, so ``recorded_at`` is set to the
    extract time and ``entry_id`` to a hash of the row's content and that time. The accuracy of jobs that
    measure when attendance is recorded, such as ``entry_lag``, is therefore limited by the extract frequency.
    """
    source_table, source_columns = SHORT_NAMES[name]
    schema = get_declared_schema(name)
    data_columns = [column for column in schema.names if column not in VERSION_ORDER]
    df = (
        database.scan(source_table, _JDBC_PARTITION_COLUMNS.get(source_table))
        .select(*source_columns.split())
        .toDF(*data_columns)
    )
    # Keep timestamps timezone-naive to match the source database.
    column_types = {
        field.name: field.dataType.simpleString().replace("timestamp", "timestamp_ntz")
        for field in schema
    }
    df = df.select(*[col(column).cast(column_types[column]) for column in data_columns])
    if name == "attendance":
        now = lit(datetime.now(UTC))
        df = df.withColumns(
            {"entry_id": xxhash64(content_hash(*data_columns), now), "recorded_at": now}
        )
    return df.select(*schema.names)


def with_first_seen(extract_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Preserve the original ``entry_id`` and ``recorded_at`` of records already seen in an earlier extract."""
    row_hash = content_hash(
        *(column for column in stored_df.columns if column not in VERSION_ORDER)
    ).alias("content")
    join_keys = [row_hash, struct(*STUDENT_DAY_KEY).alias("day")]
    first_seen_df = stored_df.groupBy(*join_keys).agg(F.min(save()).alias("first"))
    joined_df = extract_df.select("*", *join_keys).join(
        first_seen_df, ["content", "day"], "left"
    )
    return joined_df.withColumns(
        {name: coalesce(f"first.{name}", name) for name in VERSION_ORDER}
    ).select(*stored_df.columns)
