"""A Parquet table with upsert support, for clusters without a transactional table format."""

import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from rollbook.config import TuningConfig
from rollbook.operators.ordering import top_ranked_per_key
from rollbook.sources.storage import glob_paths, create_empty_df

_NUMBER, _PART = "commit_no", "part"
_CHANGES, _SNAPSHOT = "changes", "snapshot"


class _Commit(NamedTuple):
    number: int
    kind: str
    label: str
    path: str
    # The commit's partition subdirectories. An unpartitioned table has the single partition ``""``.
    parts: list[str]


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table in which an upsert replaces all existing rows for the keys in the batch.

    Each upsert writes only its own rows to a new directory, which becomes visible once Spark writes
    its ``_SUCCESS`` marker, so an interrupted write leaves the previous state readable. Reads return
    each key's rows from the latest commit, or the top-ranked rows by ``precedence`` if given.

    ``divided_by`` is a low-cardinality partition expression derived from the key, such as a date
    bucket. A batch then reads and compacts only the partitions it affects, so its cost does not
    grow with the table.

    The table assumes a single writer, caches its commit listing, and never deletes files.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    precedence: Sequence[Column] = ()
    divided_by: Column | None = None

    def labels(self) -> list[str]:
        """Return the labels of all committed batches, oldest first."""
        return [commit.label for commit in self._commits if commit.kind == _CHANGES]

    def upsert(self, df: DataFrame, label: str) -> None:
        """Upsert a batch unless ``label`` is already committed. The batch must hold one version of each key."""
        if not re.fullmatch(r"\w+", label):
            raise ValueError(
                f"a batch label may hold only letters, digits and '_', not {label!r}"
            )
        if label not in self.labels():
            self._write(df, _CHANGES, label)
            self.compact(TuningConfig.of(self.spark).max_live_commits)

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._current(self._live())

    def lookup(self, lookup_keys: DataFrame) -> DataFrame:
        """Return the current rows matching ``lookup_keys``, whose columns must be a subset of the key."""
        return self._current(self._live(), lookup_keys)

    def touched_by(self, label: str, group_cols: Sequence[str]) -> DataFrame:
        """Return the current rows of the groups affected by a batch. A group must not span partitions."""
        batch = self._batch(label)
        live_paths = {
            partition: paths
            for partition, paths in self._live().items()
            if partition in batch.parts
        }
        is_only_commit = all(paths == [batch.path] for paths in live_paths.values())
        return self._current(
            live_paths,
            (
                None
                if is_only_commit
                else self.changes(label).select(*group_cols).distinct()
            ),
        )

    def touched_by_other(
        self, other: "UpsertTable", label: str, group_cols: Sequence[str]
    ) -> DataFrame:
        """Like ``touched_by``, but for a batch of another table with the same partitioning."""
        partitions = other._batch(label).parts
        live_paths = {
            partition: paths
            for partition, paths in self._live().items()
            if partition in partitions
        }
        return self._current(
            live_paths, other.changes(label).select(*group_cols).distinct()
        )

    def changes(self, label: str) -> DataFrame:
        """Return the rows written by the given batch."""
        batch = self._batch(label)
        return self._current({partition: [batch.path] for partition in batch.parts})

    def compact(self, max_commits: int = 1) -> None:
        """Compact partitions with over ``max_commits`` live commits into a snapshot that needs no shuffle to read."""
        if fragmented := {
            partition: paths
            for partition, paths in self._live().items()
            if len(paths) > max_commits
        }:
            self._write(self._current(fragmented), _SNAPSHOT, "")

    def superseded(self) -> list[str]:
        """List the directories whose data files new readers no longer need, for an external retention job.

        Their ``_SUCCESS`` markers must be kept, since they record which batches have been committed.
        """
        live_paths = self._live()
        return [
            f"{c.path}/{part}"
            for c in self._commits
            for part in c.parts
            if c.path not in live_paths[part]
        ]

    @cached_property
    def _commits(self) -> list[_Commit]:
        return self._listed("*")

    def _listed(self, pattern: str) -> list[_Commit]:
        names_by_dir = defaultdict(list)
        for path in glob_paths(
            self.spark, f"{self.path}/{pattern}/{{_SUCCESS,{_PART}=*}}"
        ):
            commit_dir, _, name = path.rpartition("/")
            names_by_dir[commit_dir].append(name)
        commits = []
        for commit_dir, (marker, *names) in names_by_dir.items():
            if marker == "_SUCCESS":
                commit_no, kind, label, _ = commit_dir.rpartition("/")[2].split("-")
                commits.append(
                    _Commit(
                        int(commit_no),
                        kind,
                        label,
                        commit_dir,
                        [""] if self.divided_by is None else names,
                    )
                )
        return commits

    def _batch(self, label: str) -> _Commit:
        return next(
            commit for commit in reversed(self._commits) if commit.label == label
        )

    def _live(self) -> dict[str, list[str]]:
        """Map each partition to the commit paths of its latest snapshot and all subsequent changes."""
        paths = {}
        for commit in self._commits:
            for partition in commit.parts:
                paths[partition] = (
                    [commit.path]
                    if commit.kind == _SNAPSHOT
                    else [*paths.get(partition, []), commit.path]
                )
        return paths

    def _current(
        self, live_paths: dict[str, list[str]], lookup_keys: DataFrame | None = None
    ) -> DataFrame:
        df = self._load(
            f"{path}/{partition}"
            for partition, paths in live_paths.items()
            for path in paths
        )
        if lookup_keys is not None:
            df = df.join(lookup_keys, lookup_keys.columns, "left_semi").select(
                *df.columns
            )
        if any(len(paths) > 1 for paths in live_paths.values()):
            # A key occurs in at most ``max_live_commits`` commits, so key skew is not a concern.
            df = top_ranked_per_key(df, self.keys, [*self.precedence, desc(_NUMBER)])
        return df.drop(_NUMBER)

    def _write(self, df: DataFrame, kind: str, label: str) -> None:
        commit_no = self._commits[-1].number + 1 if self._commits else 1
        # The random suffix prevents a retry from colliding with the output of a failed attempt.
        dir_name = f"{commit_no:09d}-{kind}-{label}-{uuid.uuid4().hex[:8]}"
        df = df.to(StructType.fromDDL(self.schema)).withColumn(_NUMBER, lit(commit_no))
        is_partitioned = self.divided_by is not None
        writer = (
            df.withColumn(_PART, self.divided_by).write.partitionBy(_PART)
            if is_partitioned
            else df.write
        )
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(f"{self.path}/{dir_name}")
        self._commits.extend(self._listed(dir_name))

    def _load(self, paths: Iterable[str]) -> DataFrame:
        schema = StructType.fromDDL(f"{self.schema}, {_NUMBER} int")
        paths = list(paths)
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, schema)
        )
