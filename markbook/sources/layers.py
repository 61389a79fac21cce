"""Merge-on-read keyed stores that write changes as delta layers.

A bucket holds its base files plus later appends in ``layer=<number>`` folders. Spark commits such a
folder by renaming it, so each layer appears atomically. Once a bucket has too many layers, it is
compacted into new base files.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from markbook.scaling.joins import join_summary
from markbook.scaling.scratch import materialize
from markbook.schema import BIGINT, BOOLEAN, build_schema
from markbook.settings import BUCKET_LAYERS
from markbook.sources.folder import literal_path_reader
from markbook.sources.stores import PARTITION_COLUMNS, KeyedStore

_VERSION = build_schema(["_version", "_withdrawn"], _version=BIGINT, _withdrawn=BOOLEAN)


class LayeredStore(KeyedStore):
    """A keyed store that writes, lists and compacts layers. Reads union the base and all layers."""

    def _scan(self, folders: Collection[str]) -> DataFrame:
        return (
            self._scan_layers(folders)
            if self._has_layers(folders)
            else super()._scan(folders)
        )

    def _has_layers(self, folders: Collection[str]) -> bool:
        return any(
            (self.folder / name).has_match(
                "layer=*" if "/" in name else "shard=*/layer=*"
            )
            for name in folders
        )

    def _scan_layers(self, folders: Collection[str]) -> DataFrame:
        return self._scan_files(folders, self.schema)

    def _scan_files(self, folders: Collection[str], columns: StructType) -> DataFrame:
        """Read base and layer files. Their depths differ, which rules out partition discovery."""
        paths = [
            (self.folder / name).path
            for name in folders
            if (self.folder / name).exists()
        ]
        reader = (
            literal_path_reader(self.folder.spark)
            .schema(columns)
            .options(recursiveFileLookup=True)
        )
        partition_expr = "substring_index(substring_index(_metadata.file_path, '/{0}=', -1), '/', 1) AS {0}"
        return reader.parquet(*paths).selectExpr(
            "*", *map(partition_expr.format, PARTITION_COLUMNS)
        )

    def _layers(self, bucket: str) -> list[int]:
        return [
            int(name.removeprefix("layer="))
            for name in (self.folder / bucket).names("layer=")
        ]

    def _add_layer(self, partitioned_df: DataFrame, layer_number: int) -> None:
        writer = (
            self._arranged(partitioned_df)
            .withColumn("layer", F.lit(layer_number))
            .write
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.folder.path,
            mode="overwrite",
            partitionBy=[*PARTITION_COLUMNS, "layer"],
        )

    def _tidy(self, buckets: Collection[str]) -> None:
        """Compact any of these buckets over the layer limit; rebucket their sections as needed."""
        max_layers = BUCKET_LAYERS.of(self.folder.spark)
        if to_compact := [
            bucket for bucket in buckets if len(self._layers(bucket)) > max_layers
        ]:
            self._compact(to_compact)
        self._grow(
            {bucket.split("/")[0].removeprefix("section=") for bucket in buckets}
        )

    def _compact(self, buckets: Collection[str]) -> None:
        self._rewrite(self._scan(buckets))

    def compact(self) -> None:
        """Compact every bucket that has layers, so a plain Parquet reader can read the table."""
        self.recover()
        if to_compact := [
            bucket for bucket in self._partitions() if self._layers(bucket)
        ]:
            self._compact(to_compact)


class VersionedStore(LayeredStore):
    """A keyed store that appends new versions. Reads return the latest version of each key."""

    def append(self, df: DataFrame, withdrawn: DataFrame | None = None) -> None:
        """Upsert like `replace`, but write only the new rows, and each of them only once.

        After a crash, each key has either its old or its new rows, and retrying is idempotent.
        """
        self.recover()
        changes_df = df.select(*self.schema.names, F.lit(False).alias("_withdrawn"))
        if not self._sections():
            self.overwrite(materialize(changes_df))
            return
        if withdrawn is not None:
            tombstones_df = withdrawn.select(
                *self.key, F.lit(True).alias("_withdrawn")
            ).distinct()
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        changes_df = materialize(changes_df)
        if self._open_sections(changes_df):
            partitioned_df = self._placed(changes_df)
            buckets = self._partitions_of(partitioned_df)
            version = 1 + max(
                (n for bucket in buckets for n in self._layers(bucket)), default=0
            )
            self._add_layer(
                partitioned_df.withColumn("_version", F.lit(version).cast(BIGINT)),
                version,
            )
            self._tidy(buckets)

    def _scan_layers(self, folders: Collection[str]) -> DataFrame:
        stored_df = self._scan_files(folders, StructType([*self.schema, *_VERSION]))
        layers_df = stored_df.where("_metadata.file_path RLIKE '/layer=[0-9]+/[^/]*$'")
        latest_versions_df = layers_df.groupBy(*self.key).agg(
            F.max("_version").alias("_newest")
        )
        return (
            join_summary(stored_df, latest_versions_df, self.key, "left")
            .where("_version <=> _newest AND _withdrawn IS NOT TRUE")
            .drop("_newest", *_VERSION.names)
        )
