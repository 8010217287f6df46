"""Helpers for writing small district datasets and comparing Spark results with DuckDB's."""

import io
import math
import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicFrame

from rollbook.config import CONF_PREFIX
from rollbook.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us"),
}


def get_sample_dir(name: str) -> str:
    """Return the directory of a sample district dataset, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def append_parquet_file(
    data_dir: Path | str, table_name: str, rows: list[dict]
) -> None:
    """Append one Parquet file to a table. Columns missing from a row are written as null."""
    columns = (column.split() for column in SCHEMAS[table_name].split(", "))
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    path = Path(data_dir, f"{table_name}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    part_number = len(list(path.iterdir()))
    pq.write_table(
        pa.Table.from_pylist(rows, schema), path / f"part-{part_number:03d}.parquet"
    )


def write_district(data_dir: Path, **tables: list[dict]) -> str:
    """Write all district tables and return their directory. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        append_parquet_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against a district's tables and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_values = [value for value in row if not isinstance(value, float)]
        return repr(non_float_values), [
            value for value in row if isinstance(value, float)
        ]

    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=sort_key,
    )


def _strip_timezones(table: pa.Table) -> pa.Table:
    fields = [
        f.with_type(pa.timestamp("us")) if pa.types.is_timestamp(f.type) else f
        for f in table.schema
    ]
    return table.cast(pa.schema(fields))


def _same(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, non-nested types and rows, ignoring row order."""

    def get_schema(table: pa.Table) -> list[tuple]:
        return [
            (f.name, "nested" if pa.types.is_nested(f.type) else f.type)
            for f in table.schema
        ]

    actual = _strip_timezones(actual)
    expected = _strip_timezones(expected)
    assert get_schema(actual) == get_schema(
        expected
    ), f"{get_schema(actual)} != {get_schema(expected)}"
    for row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=False
    ):
        assert row == expected_row or all(
            map(_same, row, expected_row)
        ), f"{row} != {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> int:
    """Assert that the DataFrame matches the result of the SQL query, and return the row count."""
    expected = run_sql(query, data_dir)
    assert_same_rows(result_df.toArrow(), expected)
    return expected.num_rows


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that the plan has no Cartesian or nested loop joins and runs no Python on the executors."""
    plan = get_physical_plan(df)
    for operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "EvalPython",
        "InPandas",
    ):
        assert operator not in plan, f"the plan has a {operator}"


@contextmanager
def checked_plans() -> Iterator[None]:
    """Check the plan of each DataFrame written or checkpointed in the block, as downstream plans show only a scan."""
    checkpoint = ClassicFrame.checkpoint
    write = ClassicFrame.write.fget

    def add_plan_check(method: Callable) -> Callable:
        def wrapper(df: DataFrame):
            assert_scalable_plan(df)
            return method(df)

        return wrapper

    with patch.multiple(
        ClassicFrame,
        checkpoint=add_plan_check(checkpoint),
        write=property(add_plan_check(write)),
    ):
        yield


def job_name(job: Callable) -> str:
    """Return the job's name for use as a parametrized test ID."""
    return job.__name__


def list_data_files(directory: Path) -> set[Path]:
    """List the Parquet part files under a directory, recursively. Spark gives each a unique name."""
    return set(directory.rglob("part-*.parquet"))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted by those columns."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


@contextmanager
def session_settings(
    spark: SparkSession, settings: dict[str, object]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = spark.conf.getAll
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key in settings:
            if key in original_settings:
                spark.conf.set(key, original_settings[key])
            else:
                spark.conf.unset(key)


def override_config(spark: SparkSession, **settings: object):
    """Return a context manager that temporarily overrides business rules or tuning settings."""
    return session_settings(
        spark, {CONF_PREFIX + name: value for name, value in settings.items()}
    )
