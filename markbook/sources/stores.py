"""Parquet tables that are updated by overwriting only the affected partitions.

Tables are partitioned as ``section=<year or mode>/shard=<subpartition>``, and any Parquet reader
can open them. Both partition values are derived and path-safe; their source columns stay in the
data files, which preserves null, empty and very long strings. Each table assumes a single writer at
a time.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from markbook.functions.disciplines import KNOWN_TYPES, mark_sort_key
from markbook.scaling.joins import SaltedTable, join_summary
from markbook.scaling.partitioning import range_partition_and_sort
from markbook.scaling.scratch import materialize, staging_area
from markbook.schema import CLEANED_PERFORMANCES, GROUP_KEY, build_schema
from markbook.scope import EVERYTHING, Scope, list_section, section_year
from markbook.settings import BUCKET_BYTES
from markbook.sources.folder import Folder, literal_path_reader
from markbook.sources.tables import empty_dataframe, read_parquet_folder

PARTITION_COLUMNS = ["section", "shard"]
_PARTITION_PATH = "concat('section=', section, '/shard=', shard)"
_BUCKETS_MARKER = "_BUCKETS_"


class PartitionedStore(ABC):
    """Base class for reads and crash-safe partition rewrites. Subclasses define partitioning."""

    def __init__(self, folder: Folder, schema: StructType) -> None:
        self.folder = folder
        self.schema = schema
        self._stored_schema = StructType([*schema, *build_schema(PARTITION_COLUMNS)])
        self._staging = folder / "_staging"

    @abstractmethod
    def _placed(self, df: DataFrame) -> DataFrame:
        """Add the ``section`` and ``shard`` partition columns."""

    @abstractmethod
    def _arranged(self, partitioned_df: DataFrame) -> DataFrame:
        """Distribute rows that already have their partition columns across write tasks."""

    def read(self, scope: Scope = EVERYTHING) -> DataFrame:
        """Read a scope without listing files in other sections. A missing table reads as empty."""
        return self._scan(self._sections(scope)).drop(*PARTITION_COLUMNS)

    def season_years(self, scope: Scope = EVERYTHING) -> list[int]:
        """Return the list years that have, or previously had, rows in this table."""
        years = (
            section_year(name.removeprefix("section="))
            for name in self._sections(scope)
        )
        return [year for year in years if year is not None]

    def was_emptied(self, scope: Scope) -> bool:
        """Return whether a scope previously had rows and is now empty."""
        return bool(self._sections(scope)) and self.read(scope).isEmpty()

    def overwrite(self, df: DataFrame, scope: Scope = EVERYTHING) -> None:
        """Overwrite a scope with the in-scope rows of ``df``, leaving other data unchanged."""
        self.recover()
        sentinel_files = {
            name: (self.folder / name).any_part() for name in self._partitions(scope)
        }
        self._write(self._placed(scope.restrict(df)))
        self._empty(
            [name for name, part in sentinel_files.items() if part and part.exists()]
        )

    def clear(self, scope: Scope) -> None:
        """Delete all rows in a scope."""
        self.recover()
        self._empty(self._partitions(scope))

    def recover(self) -> None:
        """Complete any rewrite interrupted while swapping partitions. Writers call this first."""
        for name in self._staging.names():
            staging_dir = self._staging / name
            markers = staging_dir.names("_")
            if "_STAGED" in markers and "_APPLIED" not in markers:
                self._apply(staging_dir)

    def _rewrite(self, partitioned_df: DataFrame, *markers: str) -> None:
        """Overwrite partitions with rows derived from them.

        Spark deletes a partition just before moving in its replacement, so the rows are staged
        first: a crash between the two steps would otherwise lose them. The ``markers`` are staged
        alongside the rows for `_apply` to process.
        """
        with self._staging.work_area() as staging_dir:
            partitioned_df.write.parquet((staging_dir / "rows").path)
            for marker in (*markers, "_STAGED"):
                staging_dir.add_file(marker)
            self._apply(staging_dir)

    def _apply(self, staging_dir: Folder) -> None:
        self._write(read_parquet_folder(staging_dir / "rows", self._stored_schema))
        staging_dir.add_file("_APPLIED")

    def _write(self, partitioned_df: DataFrame, mode: str = "overwrite") -> None:
        writer = self._arranged(partitioned_df.select(*self._stored_schema.names)).write
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.folder.path, mode=mode, partitionBy=PARTITION_COLUMNS
        )

    def _empty(self, partitions: Collection[str]) -> None:
        """Truncate partitions that received no rows, which dynamic partition overwrite skips."""
        for name in partitions:
            empty_df = empty_dataframe(self.folder.spark, self.schema)
            empty_df.write.parquet((self.folder / name).path, mode="overwrite")

    def _scan(self, folders: Collection[str]) -> DataFrame:
        """Read the given sections or partitions, skipping any that do not exist."""
        paths = [
            (self.folder / name).path
            for name in folders
            if (self.folder / name).exists()
        ]
        if not paths:
            return empty_dataframe(self.folder.spark, self._stored_schema)
        reader = literal_path_reader(self.folder.spark).schema(self._stored_schema)
        return reader.option("basePath", self.folder.path).parquet(*paths)

    def _sections(self, scope: Scope = EVERYTHING) -> list[str]:
        names = self.folder.names("section=")
        return [name for name in names if scope.covers(name.removeprefix("section="))]

    def _partitions(self, scope: Scope = EVERYTHING) -> list[str]:
        return [
            f"{section}/{shard}"
            for section in self._sections(scope)
            for shard in (self.folder / section).names("shard=")
        ]

    @staticmethod
    def _partitions_of(partitioned_df: DataFrame) -> set[str]:
        """Collect the distinct partition paths of the rows. The layout bounds the result size."""
        return {
            row[0]
            for row in partitioned_df.selectExpr(_PARTITION_PATH).distinct().collect()
        }


class KeyedStore(PartitionedStore):
    """A table in which all rows of a key, such as a list, are replaced together.

    Keys are hashed into buckets, so upserting a key rewrites a single bucket, and the number of
    folders scales with data size rather than key cardinality. As in a hash table, a section that
    outgrows its buckets is rehashed into at least twice as many, which keeps the cost of an upsert
    roughly constant.
    """

    # Estimated Parquet bytes per row, used to size the buckets of a section with no files yet.
    _row_bytes = 32

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        key: Sequence[str],
        section: Callable[[], Column] = list_section,
    ) -> None:
        super().__init__(folder, schema)
        self.key = list(key)
        self._section = section

    def overwrite(self, df: DataFrame, scope: Scope = EVERYTHING) -> None:
        self.recover()
        sections = self._open_sections(scope.restrict(df))
        super().overwrite(df, scope)
        self._grow(sections)

    def add(self, df: DataFrame) -> None:
        """Append rows, keeping existing rows for their keys. A crash may leave a partial write."""
        self.recover()
        if sections := self._open_sections(df):
            self._write(self._placed(df), mode="append")
            self._grow(sections)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the stored rows for the given keys, scanning only their buckets."""
        if not self._sections():
            return self.read()
        stored_df = self._scan(self._partitions_of(self._placed(keys_df)))
        distinct_keys_df = keys_df.select(*self.key).distinct()
        return join_summary(stored_df, distinct_keys_df, self.key, "left_semi").drop(
            *PARTITION_COLUMNS
        )

    def replace(self, df: DataFrame, withdrawn: DataFrame | None = None) -> None:
        """Upsert ``df``, replacing all stored rows that have the same keys.

        Stored rows for the keys in ``withdrawn`` are deleted even if ``df`` has no replacements.
        """
        self.recover()
        df = df.select(*self.schema.names)
        if not self._sections():
            self.overwrite(df)
            return
        df = materialize(df)
        sections = self._open_sections(df)
        incoming_df = self._placed(df)
        keys_df = incoming_df.select(*self.key)
        upsert_buckets, delete_buckets = self._partitions_of(incoming_df), set()
        if withdrawn is not None:
            keys_df = keys_df.unionByName(withdrawn.select(*self.key))
            delete_buckets = (
                self._partitions_of(self._placed(withdrawn)) - upsert_buckets
            )
        existing_buckets = {
            name
            for name in upsert_buckets | delete_buckets
            if (self.folder / name).exists()
        }
        if existing_buckets:
            stored_df = self._scan(existing_buckets)
            unchanged_df = join_summary(
                stored_df, keys_df.distinct(), self.key, "left_anti"
            )
            empty_buckets = (
                delete_buckets - self._partitions_of(unchanged_df)
                if delete_buckets
                else delete_buckets
            )
            self._rewrite(unchanged_df.unionByName(incoming_df))
            self._empty(empty_buckets)
        elif upsert_buckets:
            self._write(incoming_df)
        self._grow(sections)

    def _bucket_counts(self) -> dict[str, int]:
        """Return the bucket count of each multi-bucket section, taken from its highest marker."""
        names = self.folder.names(_BUCKETS_MARKER)
        markers = (name.removeprefix(_BUCKETS_MARKER) for name in names)
        counts = (marker.split("_", 1) for marker in markers)
        return dict(sorted((section, int(count)) for count, section in counts))

    def _buckets_for(self, size_bytes: int) -> int:
        return 1 << (size_bytes // BUCKET_BYTES.of(self.folder.spark)).bit_length()

    def _open_sections(self, df: DataFrame) -> list[str]:
        """Return the sections in ``df``, initializing the bucket count of any new ones."""
        row_counts = dict(df.groupBy(self._section()).count().collect())
        existing_sections = self._sections()
        for section, row_count in row_counts.items():
            num_buckets = self._buckets_for(row_count * self._row_bytes)
            if num_buckets > 1 and f"section={section}" not in existing_sections:
                self.folder.add_file(f"{_BUCKETS_MARKER}{num_buckets}_{section}")
        return list(row_counts)

    def _grow(self, sections: Collection[str]) -> None:
        bucket_counts = self._bucket_counts()
        for section in sections:
            num_buckets = self._buckets_for(
                (self.folder / f"section={section}").size_bytes()
            )
            if num_buckets > bucket_counts.get(section, 1):
                stored_df = self._scan([f"section={section}"])
                rebucketed_df = stored_df.withColumn(
                    "shard", self._bucket(F.lit(num_buckets))
                )
                self._rewrite(
                    rebucketed_df, f"{_BUCKETS_MARKER}{num_buckets}_{section}"
                )

    def _apply(self, staging_dir: Folder) -> None:
        for marker in staging_dir.names(_BUCKETS_MARKER):
            section = f"section={marker.removeprefix(_BUCKETS_MARKER).split('_', 1)[1]}"
            staged_buckets = self._partitions_of(
                read_parquet_folder(staging_dir / "rows", self._stored_schema)
            )
            existing_buckets = {
                f"{section}/{shard}"
                for shard in (self.folder / section).names("shard=")
            }
            self._empty(existing_buckets - staged_buckets)
            self.folder.add_file(marker)
        super()._apply(staging_dir)

    def _bucket(self, num_buckets: Column) -> Column:
        # Hash keys as strings so the bucket does not depend on the caller's integer width.
        key_exprs = ", ".join(f"CAST(`{name}` AS string)" for name in self.key)
        return F.pmod(F.expr(f"xxhash64({key_exprs})"), num_buckets).cast("string")

    def _placed(self, df: DataFrame) -> DataFrame:
        bucket_counts = F.from_json(
            F.lit(json.dumps(self._bucket_counts())), "map<string, int>"
        )
        num_buckets = F.coalesce(
            F.try_element_at(bucket_counts, F.col("section")), F.lit(1)
        )
        return df.withColumn("section", self._section()).withColumn(
            "shard", self._bucket(num_buckets)
        )

    def _arranged(self, partitioned_df: DataFrame) -> DataFrame:
        return SaltedTable(partitioned_df, PARTITION_COLUMNS).clustered()


class CleanedStore(PartitionedStore):
    """Cleaned performances, partitioned by list year and event type.

    Read in file name order, a partition is sorted by discipline group and then by mark, best first.
    A large group spans several files, and a group whose rows are all deleted leaves no stale files.
    """

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder, CLEANED_PERFORMANCES)

    def overwrite(self, df: DataFrame, scope: Scope = EVERYTHING) -> None:
        with staging_area(self.folder.spark) as stage:
            super().overwrite(stage(scope.restrict(df)), scope)

    def update(
        self, affected_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Transform the partition of each affected ``mode``, ``list_year`` and ``type``.

        ``transform`` must preserve every row and these three columns.
        """
        self.recover()
        partitions = self._partitions_of(self._placed(affected_df))
        if partitions:
            self._rewrite(transform(self._scan(partitions)))

    def _placed(self, df: DataFrame) -> DataFrame:
        event_type = F.col("type")
        shard = F.when(event_type.isin(*KNOWN_TYPES), event_type).otherwise("other")
        return df.withColumns({"section": list_section(), "shard": shard})

    def _arranged(self, partitioned_df: DataFrame) -> DataFrame:
        return range_partition_and_sort(
            partitioned_df, [*PARTITION_COLUMNS, *GROUP_KEY], mark_sort_key()
        )
