"""Access to the district's Parquet tables, which are updated through versioned loads."""

import uuid
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rollbook.config import BusinessRules
from rollbook.sources.schemas import SCHEMAS, validate_schema, get_declared_schema
from rollbook.sources.storage import glob_paths, touch

_COMPLETION_MARKER = "_COMPLETE"


def _table(name: str) -> property:
    return property(lambda district: district.table(name))


class District:
    """The tables under ``data_dir`` and the business rules that apply to them.

    Table ``x`` is the file or directory ``x.parquet``. Tables are read lazily, so a job needs
    only the ones it uses, and with their declared schemas, so there is no schema inference.

    A load replaces or appends to tables by writing a new numbered directory under ``loads``, which becomes
    visible once its completion marker is written. All tables in a load therefore change atomically, running
    jobs keep a consistent snapshot, and no data is ever deleted.
    """

    students = _table("students")
    contacts = _table("contacts")
    enrollments = _table("enrollments")
    attendance = _table("attendance")
    calendar = _table("calendar")
    absence_codes = _table("absence_codes")
    code_map = _table("code_map")
    schools = _table("schools")
    staff = _table("staff")
    code_lookup = _table("code_lookup")
    cohort_schedule = _table("cohort_schedule")
    templates = _table("templates")

    def __init__(
        self, spark: SparkSession, data_dir: str, rules: BusinessRules | None = None
    ):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.rules = rules or BusinessRules.of(spark)
        self._opened: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        """Return the table's base path, which is used until a load replaces the table."""
        return f"{self.data_dir}/{name}.parquet"

    def paths(self, name: str) -> list[str]:
        """Return the table's current paths: its latest full snapshot and any later appends."""
        paths = [self.path(name)]
        for path in self._loaded:
            if path.endswith(f"/{name}.whole"):
                paths = [path]
            elif path.endswith(f"/{name}.added"):
                paths.append(path)
        return paths

    def arrivals(self, name: str) -> str:
        """Return a glob pattern matching all existing and future files of a table, for streaming reads."""
        return f"{self.data_dir}/{{{name}.parquet,loads/*/{name}.*}}"

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return bool(glob_paths(self.spark, self.paths(name)[0]))

    def table(self, name: str) -> DataFrame:
        """Return a table by name. Its files are listed only once, so a job sees a consistent snapshot."""
        if name not in self._opened:
            self._opened[name] = self.spark.read.schema(SCHEMAS[name]).parquet(
                *self.paths(name)
            )
        return self._opened[name]

    def checked_table(self, name: str) -> DataFrame:
        """Return a table by name after validating its file schema against the declared schema."""
        validate_schema(
            name,
            self.spark.read.parquet(*self.paths(name)).schema,
            get_declared_schema(name),
        )
        return self.table(name)

    def replace(self, tables: Mapping[str, DataFrame]) -> "District":
        """Replace the given tables in a single load and return the updated district."""
        return self._load({f"{name}.whole": df for name, df in tables.items()})

    def extend(self, name: str, df: DataFrame) -> "District":
        """Append rows to a table, creating it if needed, and return the updated district."""
        return self._load({f"{name}.{'added' if self.has(name) else 'whole'}": df})

    @cached_property
    def _loaded(self) -> list[str]:
        """All paths in committed loads, oldest first."""
        paths = glob_paths(self.spark, f"{self.data_dir}/loads/*/*")
        committed_dirs = {
            path.rpartition("/")[0]
            for path in paths
            if path.endswith(f"/{_COMPLETION_MARKER}")
        }
        return [path for path in paths if path.rpartition("/")[0] in committed_dirs]

    def _load(self, tables: Mapping[str, DataFrame]) -> "District":
        existing_loads = glob_paths(self.spark, f"{self.data_dir}/loads/[0-9]*")
        version = (
            max(
                (
                    int(path.rpartition("/")[2].partition("-")[0])
                    for path in existing_loads
                ),
                default=0,
            )
            + 1
        )
        load_dir = f"{self.data_dir}/loads/{version:09d}-{uuid.uuid4().hex[:8]}"
        for name, df in tables.items():
            df.write.parquet(f"{load_dir}/{name}")
        touch(self.spark, f"{load_dir}/{_COMPLETION_MARKER}")
        return District(self.spark, self.data_dir, self.rules)
