"""Discover files with arbitrary names and read them whole or as lines by input split.

Spark's file index skips names that start with ``_`` or ``.``, even when they are passed explicitly,
and Hadoop cannot build the checksum path for a local file with a colon in its name. Such files are
therefore mounted under safe names in a Hadoop ViewFs that exists only in the options of a single
scan. No data is copied, and nothing is written to the source folder.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from markbook.session import temporary_setting
from markbook.sources.folder import Folder, literal_path_reader

_LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Names that Spark treats as hidden metadata files, and all names that require a mount.
_HIDDEN_NAME_PATTERN = r"\.[^/]*|_[^=/]*"
_UNSUPPORTED_NAME_PATTERN = rf"{_HIDDEN_NAME_PATTERN}|[^:/]*:[^/]*"
_WITHOUT_CHECKSUMS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


@dataclass(frozen=True)
class TextFiles:
    """The ``lines`` of a set of files, and a ``listing`` of every ``file``, including empty ones.

    Each line has its ``file`` URI, the file's ``size_bytes``, the ``start`` offset of the input
    split in which it begins, and its text in ``line``, without the line feed.
    """

    lines: DataFrame
    listing: DataFrame

    def where(self, condition: Column) -> "TextFiles":
        """Filter files by a condition on the ``file`` URI. Excluded files are never opened."""
        return TextFiles(self.lines.where(condition), self.listing.where(condition))

    def union(self, other: "TextFiles") -> "TextFiles":
        """Return the union of both sets of files."""
        return TextFiles(
            self.lines.union(other.lines), self.listing.union(other.listing)
        )


def load_paths(
    spark: SparkSession, reader: DataFrameReader, paths: Sequence[str]
) -> DataFrame:
    """Load paths, listing files with one task per core instead of Spark's one task per folder."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    with temporary_setting(spark, _LISTING_PARALLELISM, parallelism):
        return reader.load(list(paths))


@dataclass(frozen=True)
class _ReadStrategy:
    """The paths and reader options that Spark uses to open a set of files.

    ``takes`` and ``file`` are expressions over ``address``, the URI that Spark opens. ``takes``
    selects the files this strategy handles, and ``file`` resolves their original URI.
    """

    paths: Sequence[str]
    options: Mapping[str, str]
    takes: Column
    file: Column

    def _load(self, spark: SparkSession, reader: DataFrameReader) -> DataFrame:
        scan_df = load_paths(spark, reader.options(**self.options), self.paths)
        return scan_df.withColumn("address", F.col("_metadata.file_path"))

    def _named(self, df: DataFrame, *columns: Column | str) -> DataFrame:
        return df.where(self.takes).select(self.file.alias("file"), *columns)

    def text_files(self, spark: SparkSession) -> TextFiles:
        scan_df = self._load(
            spark, literal_path_reader(spark).format("text").option("lineSep", "\n")
        )
        lines_df = self._named(
            scan_df,
            F.col("_metadata.file_size").alias("size_bytes"),
            F.col("_metadata.file_block_start").alias("start"),
            F.col("value").alias("line"),
        )
        # Empty files yield no rows, so convert Spark's file listing to a DataFrame inside the JVM.
        jvm = spark._jvm
        input_files = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            scan_df._jdf.inputFiles()
        )
        encoder = jvm.org.apache.spark.sql.Encoders.STRING()
        listing_df = DataFrame(
            spark._jsparkSession.createDataset(input_files, encoder).toDF(), spark
        )
        return TextFiles(lines_df, self._named(listing_df.toDF("address")))

    def whole_files(self, spark: SparkSession) -> DataFrame:
        scan_df = self._load(spark, literal_path_reader(spark).format("binaryFile"))
        return self._named(scan_df, "modificationTime", "content")


def _has_unsupported_name(uri: Column) -> Column:
    """Return whether the file name requires a mount. Avoids a regex, as it runs for every line."""
    name = F.substring_index(uri, "/", -1)
    return (
        name.startswith(".")
        | name.startswith("_") & ~name.contains("=")
        | name.contains(":")
    )


def _direct_strategy(roots: Sequence[Folder], suffix: str) -> _ReadStrategy:
    return _ReadStrategy(
        paths=[root.path for root in roots if root.exists()],
        options={"recursiveFileLookup": "true", "pathGlobFilter": f"*{suffix}"},
        takes=~_has_unsupported_name(F.col("address")),
        # Normalize URIs without a host, which Spark reports as either file:/x or file:///x.
        file=F.replace("address", F.lit(":///"), F.lit(":/")),
    )


def _mount_strategy(files: Sequence[Folder]) -> _ReadStrategy:
    """Mount each file in ViewFs under its hex-encoded URI."""
    mount_table = f"v{uuid4().hex}"
    uris = (quote(file.qualified().path, safe="/:@") for file in files)
    mounts = {uri.encode().hex(): uri for uri in uris}
    links = {
        f"fs.viewfs.mounttable.{mount_table}.link./{name}": target
        for name, target in mounts.items()
    }
    return _ReadStrategy(
        paths=[f"viewfs://{mount_table}/{name}" for name in mounts],
        options=links | _WITHOUT_CHECKSUMS,
        takes=F.lit(True),
        file=F.unhex(F.substring_index("address", "/", -1)).cast("string"),
    )


def _needs_mount(place: Folder) -> bool:
    return bool(re.fullmatch(_UNSUPPORTED_NAME_PATTERN, place.name)) and place.is_file()


def _find_files_to_mount(place: Folder, suffix: str) -> Iterator[Folder]:
    """Recursively yield files to mount. Skips hidden folders, which hold uncommitted writes."""
    candidates = place.matches(f"{{[._]*{suffix},{suffix},*:*{suffix}}}")
    yield from filter(_needs_mount, candidates)
    for folder in place.subfolders():
        if not re.fullmatch(_HIDDEN_NAME_PATTERN, folder.name):
            yield from _find_files_to_mount(folder, suffix)


def _plan_read_strategies(
    roots: Sequence[Folder], suffix: str, mounted_ending: str
) -> list[_ReadStrategy]:
    """Return read strategies that together cover each file exactly once."""
    existing_roots = [root for root in roots if root.exists()]
    files_to_mount = [
        file
        for root in existing_roots
        for file in _find_files_to_mount(root, mounted_ending)
    ]
    direct = _direct_strategy(
        [root for root in existing_roots if not _needs_mount(root)], suffix
    )
    return [direct, _mount_strategy(files_to_mount)] if files_to_mount else [direct]


def visible_text_files(
    spark: SparkSession, roots: Sequence[Folder], suffix: str
) -> TextFiles:
    """Return the subset of `find_text_files` that Spark can open without a mount."""
    return _direct_strategy(roots, suffix).text_files(spark)


def find_text_files(
    spark: SparkSession, roots: Sequence[Folder], suffix: str
) -> TextFiles:
    """Find files at or under ``roots`` whose names end in ``suffix``, ignoring missing roots."""
    strategies = _plan_read_strategies(roots, suffix, mounted_ending=suffix)
    return reduce(
        TextFiles.union, (strategy.text_files(spark) for strategy in strategies)
    )


def find_whole_files(folder: Folder, suffix: str) -> DataFrame:
    """Return the ``file`` URI, ``modificationTime`` and ``content`` of the files under a folder.

    Includes every file that Spark can open directly, plus any others whose names end in ``suffix``.
    """
    if not folder.exists():
        raise FileNotFoundError(folder.path)
    strategies = _plan_read_strategies([folder], "", mounted_ending=suffix)
    return reduce(
        DataFrame.union, (strategy.whole_files(folder.spark) for strategy in strategies)
    )


def percent_decode(text: Column) -> Column:
    """Decode a percent-encoded string, returning it unchanged if the encoding is invalid."""
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def relative_file_path(root: Folder) -> Column:
    """Return the path of the ``file`` URI relative to ``root``."""
    absolute_path = percent_decode(F.regexp_replace("file", r"^[^:/]+:(//[^/]*)?", ""))
    return F.substr(absolute_path, F.lit(len(root.absolute_path()) + 2))
