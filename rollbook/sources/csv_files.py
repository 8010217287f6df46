"""Read and write RFC 4180 CSV: a header row, quotes escaped by doubling, and multiline quoted fields."""

from pyspark.sql import DataFrame, SparkSession

CORRUPT_RECORD_COLUMN = "unreadable_line"

_COMMON_OPTIONS = {
    "header": True,
    "escape": '"',
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = _COMMON_OPTIONS | {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
_READ_OPTIONS = _COMMON_OPTIONS | {
    "multiLine": True,
    # Validate each file's header against the schema instead of relying on column order.
    "enforceSchema": False,
}


def csv_write_options(quote_empty: bool = True) -> dict:
    """Return the CSV writer format and options. If ``quote_empty`` is false, ``''`` is written the same as null."""
    return _WRITE_OPTIONS | {"format": "csv", "emptyValue": '""' if quote_empty else ""}


def write_csv(
    df: DataFrame,
    path: str,
    *,
    partition_by: str | None = None,
    quote_empty: bool = True,
    **options: str,
) -> None:
    """Overwrite ``path`` with CSV files. ``options``, such as ``compression``, are passed to the Spark writer."""
    df.write.save(
        path,
        mode="overwrite",
        partitionBy=partition_by,
        **csv_write_options(quote_empty),
        **options,
    )


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of the first CSV file at ``path``."""
    return spark.read.options(**_READ_OPTIONS).csv(path).columns


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files with an explicit schema, failing on a mismatched header or a malformed record.

    Empty fields are read as null whether or not they are quoted, since spreadsheet programs quote them inconsistently.
    """
    return spark.read.schema(schema).options(**_READ_OPTIONS).csv(path, mode="FAILFAST")


def read_csv_permissive(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Recursively read CSV files under ``path``, keeping malformed records as raw text in ``CORRUPT_RECORD_COLUMN``.

    Unquoted empty fields are read as null and quoted ones as empty strings, which preserves the source values.
    Spark only detects malformed fields in the columns a query references, so callers should use all columns.
    """
    return (
        spark.read.schema(f"{schema}, {CORRUPT_RECORD_COLUMN} string")
        .options(**_READ_OPTIONS)
        # Use a Unicode noncharacter as the null sentinel so that Spark does not read "" as null.
        .option("nullValue", "\uffff")
        .csv(
            path,
            mode="PERMISSIVE",
            columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
            recursiveFileLookup=True,
        )
    )
