"""Merge-on-read upserts on plain Parquet that read and write only the data a batch affects.

Each upsert is a numbered commit: a directory of inserted and updated rows, sorted for data skipping
on key lookups. A commit becomes visible once its marker, a manifest of the table's active commits,
is written. Compaction is size-tiered: when the latest commits are similar in size, they are merged
into the next one. Rewrites per row therefore grow logarithmically with table size, and a small
change never causes a large commit to be rewritten.

A writer deletes its own superseded commits after a grace period. Cleanup of unreferenced commits
from earlier runs is left to a retention policy.
"""

import json
import posixpath
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.columns import ColumnOrName, all_of
from tallyworks.operators.joins import build_key_filter
from tallyworks.operators.windows import top_n_per_group
from tallyworks.sinks.files import HadoopFileSystem, ManagedDirectory
from tallyworks.sinks.writers import write_table
from tallyworks.sources.tables import inline_table

# Compaction thresholds: minimum commit count, and the oldest commit's maximum share of their bytes.
FOLD_COMMITS = 8
FOLD_SHARE = 0.25
# Compacted commits are retained for this many further commits so in-flight readers can finish.
GRACE_COMMITS = 16
_COMMIT_PREFIX = "commit-"
_COMMIT_MARKER = "_COMMITTED"


class KeyedTable:
    """A single-writer Parquet table with one row per key. Null is a valid key value.

    Files are sorted by the key columns, unless ``order`` sets a different sort order for lookups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        order: Sequence[ColumnOrName] = (),
    ) -> None:
        self._spark = spark
        self._path = path
        self._keys = list(keys)
        self._order = order or keys
        self._empty = inline_table(spark, [], schema)
        self._files = HadoopFileSystem(spark, path)
        self._own_commits: dict[int, ManagedDirectory] = {}
        self._folded_by: dict[int, list[int]] = {}

    def next_commit(self) -> int:
        """Return the next commit ID, which equals the number of completed commits."""
        commit_dirs = [
            name
            for name in self._files.names_in(self._path)
            if name.startswith(_COMMIT_PREFIX)
        ]
        last_id = max(
            (int(name.removeprefix(_COMMIT_PREFIX)) for name in commit_dirs), default=0
        )
        return last_id + 1 if self._files.exists(self._marker(last_id)) else last_id

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        where: Column | str = "true",
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot just before the commit ID ``before``.

        ``matching`` holds values of one key column, and ``where`` is a predicate on the keys.
        Both filters are applied before commits are merged.
        """
        base_df, *delta_dfs = (
            df.filter(where) for df in self._parts(self._sizes(before), matching)
        )
        if not delta_dfs:
            return base_df
        changed_keys = reduce(DataFrame.union, delta_dfs).select(
            F.struct(*self._keys).alias("_key")
        )
        join_condition = all_of(
            F.col(name).eqNullSafe(F.col("_key")[name]) for name in self._keys
        )
        return base_df.join(changed_keys, join_condition, "left_anti").union(
            self._newest(delta_dfs)
        )

    def read_versions(
        self,
        matching: DataFrame | None = None,
        commit_as: str | None = None,
        reused: bool = False,
    ) -> DataFrame:
        """Read a superset of the current rows for the given keys, or all keys, without a shuffle.

        The result may include superseded versions, as well as all versions of some other keys.
        ``commit_as`` names a column for each row's commit ID; a key's current row has the highest.
        For ``reused``, see :func:`build_key_filter`.
        """
        commits = list(self._sizes(None))
        dfs = self._parts(commits, matching, exact=False, reused=reused)
        if commit_as:
            dfs_with_ids = zip(dfs, commits or [0], strict=True)
            dfs = [
                df.withColumn(commit_as, F.lit(commit_id))
                for df, commit_id in dfs_with_ids
            ]
        return reduce(DataFrame.union, dfs)

    def export(self, path: str) -> DataFrame:
        """Export the current snapshot as a plain Parquet table, readable without this library."""
        return write_table(self.read(), path)

    def upsert(self, rows: DataFrame, commit_id: int | None = None) -> None:
        """Insert or replace ``rows``, which must have unique keys.

        Streaming callers pass their batch ID as ``commit_id``. Reusing the last ID overwrites that
        commit, which makes batch replays idempotent.
        """
        expected_id = self.next_commit()
        commit_id = expected_id if commit_id is None else commit_id
        if commit_id not in (expected_id - 1, expected_id):
            raise ValueError(
                f"{self._path} expects commit {expected_id}, not {commit_id}"
            )
        rows = rows.to(self._empty.schema)
        commit_sizes = self._sizes(commit_id)
        self._folded_by[commit_id] = compacted_ids = _select_commits_to_compact(
            commit_sizes
        )
        if compacted_ids:
            rows = self._newest([*self._parts(compacted_ids), rows])

        commit_dir = self._folder(commit_id)
        if not self._files.exists(commit_dir):
            self._own_commits[commit_id] = ManagedDirectory(self._spark, commit_dir)
        write_table(rows, commit_dir, searched_by=self._order)
        active_entries = [
            entry for entry in commit_sizes.items() if entry[0] not in compacted_ids
        ]
        manifest = json.dumps(
            [*active_entries, (commit_id, self._files.size_of(commit_dir))]
        )
        self._files.publish_text(self._marker(commit_id), manifest)
        for expired_id in self._folded_by.pop(commit_id - GRACE_COMMITS, []):
            if expired_id in self._own_commits:
                self._own_commits.pop(expired_id).discard()

    def _sizes(self, before: int | None) -> dict[int, int]:
        """Map each commit ID in the snapshot to its size in bytes, oldest first."""
        end_id = self.next_commit() if before is None else before
        return (
            dict(json.loads(self._files.read_text(self._marker(end_id - 1))))
            if end_id
            else {}
        )

    def _parts(
        self,
        commits: Collection[int],
        matching: DataFrame | None = None,
        **filter_options: bool,
    ) -> list[DataFrame]:
        if not commits:
            return [self._empty]
        reader = self._spark.read.schema(self._empty.schema)
        dfs = [reader.parquet(self._folder(commit_id)) for commit_id in commits]
        return (
            dfs
            if matching is None
            else list(map(build_key_filter(matching, **filter_options), dfs))
        )

    def _newest(self, dfs: Sequence[DataFrame]) -> DataFrame:
        """Return the latest row for each key, with later DataFrames taking precedence."""
        if len(dfs) == 1:
            return dfs[0]
        versioned_dfs = [
            df.withColumn("_age", F.lit(-index)) for index, df in enumerate(dfs)
        ]
        latest_df = top_n_per_group(
            reduce(DataFrame.union, versioned_dfs), self._keys, ["_age"], 1, "_place"
        )
        return latest_df.drop("_age", "_place")

    def _folder(self, commit_id: int) -> str:
        return posixpath.join(self._path, f"{_COMMIT_PREFIX}{commit_id}")

    def _marker(self, commit_id: int) -> str:
        return posixpath.join(self._folder(commit_id), _COMMIT_MARKER)


def _select_commits_to_compact(commit_sizes: dict[int, int]) -> list[int]:
    commits = list(commit_sizes)
    sizes = list(commit_sizes.values())
    for start in range(len(commits) - FOLD_COMMITS + 1):
        if sizes[start] <= FOLD_SHARE * sum(sizes[start:]):
            return commits[start:]
    return []
