"""Folders on any file system that Spark can access."""

import atexit
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrameReader, SparkSession


def literal_path_reader(spark: SparkSession) -> DataFrameReader:
    """Return ``spark.read`` with globbing disabled, so ``*``, ``[`` and ``{`` are literal."""
    return spark.read.option("__globPaths__", "false")


@dataclass(frozen=True)
class Folder:
    """A path with the file system operations that DataFrame readers and writers do not offer."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def partition(self, column: str, value: str) -> "Folder":
        """Return the partition folder that a partitioned write uses for this column value."""
        catalog_utils = (
            self.spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
        )
        return self / catalog_utils.getPartitionPathString(column, value)

    def _locate(self) -> tuple[JavaObject, JavaObject]:
        sc = self.spark.sparkContext
        hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(self.path)
        return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path

    def _at(self, status: JavaObject) -> "Folder":
        return Folder(self.spark, status.getPath().toString())

    def _glob(self, pattern: str) -> JavaObject | list:
        """Glob one level at a time, as Hadoop's globbing fails on any name containing a colon."""
        file_system, hadoop_path = self._locate()
        if not file_system.exists(hadoop_path):
            return []
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        first_filter, *nested_filters = map(hadoop.GlobFilter, pattern.split("/"))
        statuses = file_system.listStatus(hadoop_path, first_filter)
        for glob_filter in nested_filters:
            statuses = file_system.listStatus(
                hadoop.FileUtil.stat2Paths(statuses), glob_filter
            )
        return statuses

    @property
    def name(self) -> str:
        """The last component of the path."""
        return self.path.rstrip("/").rpartition("/")[2]

    def exists(self) -> bool:
        """Return whether this path exists."""
        file_system, hadoop_path = self._locate()
        return file_system.exists(hadoop_path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        file_system, hadoop_path = self._locate()
        return file_system.isFile(hadoop_path)

    def qualified(self) -> "Folder":
        """Return this folder with a fully qualified path, including scheme and host."""
        file_system, hadoop_path = self._locate()
        return Folder(self.spark, file_system.makeQualified(hadoop_path).toString())

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme or host."""
        file_system, hadoop_path = self._locate()
        return file_system.makeQualified(hadoop_path).toUri().getPath()

    def uri(self) -> str:
        """Return the full, percent-encoded URI, for use by libraries other than Spark."""
        file_system, hadoop_path = self._locate()
        return file_system.makeQualified(hadoop_path).toUri().toASCIIString()

    def names(self, prefix: str = "") -> list[str]:
        """List the sorted child names that start with ``prefix``. A missing folder has none."""
        file_system, hadoop_path = self._locate()
        statuses = (
            file_system.listStatus(hadoop_path)
            if file_system.exists(hadoop_path)
            else []
        )
        child_names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in child_names if name.startswith(prefix))

    def subfolders(self) -> list["Folder"]:
        """List direct subfolders. If there are only files, no listing is fetched from the JVM."""
        file_system, hadoop_path = self._locate()
        if file_system.getContentSummary(hadoop_path).getDirectoryCount() <= 1:
            return []
        statuses = file_system.listStatus(hadoop_path)
        return [self._at(status) for status in statuses if status.isDirectory()]

    def matches(self, pattern: str) -> list["Folder"]:
        """List paths matching a relative glob. If this path is a file, match its own name."""
        return [self._at(status) for status in self._glob(pattern)]

    def has_match(self, pattern: str) -> bool:
        """Return whether there are any `matches`, without fetching their names."""
        return len(self._glob(pattern)) > 0

    def any_part(self) -> "Folder | None":
        """Return any data file or folder directly under this path, or None if there is none."""
        file_system, hadoop_path = self._locate()
        child_names = (
            status.getPath().getName() for status in file_system.listStatus(hadoop_path)
        )
        return next(
            (self / name for name in child_names if not name.startswith(("_", "."))),
            None,
        )

    def size_bytes(self) -> int:
        """Return the total size of all files at or under this path."""
        file_system, hadoop_path = self._locate()
        return file_system.getContentSummary(hadoop_path).getLength()

    def add_file(self, name: str, text: str = "") -> None:
        """Create a marker or another small file in this folder."""
        file_system, hadoop_path = (self / name)._locate()
        with closing(file_system.create(hadoop_path)) as stream:
            stream.write(text.encode())

    def text_of(self, name: str) -> str | None:
        """Read a file written by `add_file`, or return None if it does not exist."""
        file_system, hadoop_path = (self / name)._locate()
        if not file_system.exists(hadoop_path):
            return None
        with closing(file_system.open(hadoop_path)) as stream:
            return self.spark._jvm.org.apache.commons.io.IOUtils.toString(
                stream, "UTF-8"
            )

    def move_to(self, target: "Folder") -> None:
        """Move this folder to ``target``, which must not exist yet."""
        file_system, hadoop_path = self._locate()
        destination = target._locate()[1]
        file_system.mkdirs(destination.getParent())
        if target.exists() or not file_system.rename(hadoop_path, destination):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def can_concatenate(self) -> bool:
        """Return whether the file system supports native concat, which is zero-copy on HDFS."""
        file_system, hadoop_path = self._locate()
        return file_system.hasPathCapability(hadoop_path, "fs.capability.paths.concat")

    def concatenate(self, parts: Sequence["Folder"]) -> None:
        """Concatenate sibling files into a new file at this path. The sources may be deleted."""
        file_system, hadoop_path = self._locate()
        gateway = self.spark.sparkContext._gateway
        sources = gateway.new_array(gateway.jvm.org.apache.hadoop.fs.Path, len(parts))
        for index, part in enumerate(parts):
            sources[index] = part._locate()[1]
        file_system.create(hadoop_path, False).close()
        file_system.concat(hadoop_path, sources)

    @contextmanager
    def work_area(self, prefix: str = "") -> Iterator["Folder"]:
        """Yield a temporary subfolder, deleted on success and kept for recovery on failure."""
        temp_dir = self / f"{prefix}{uuid4().hex}"
        yield temp_dir
        file_system, hadoop_path = temp_dir._locate()
        file_system.delete(hadoop_path, True)

    def process_area(self) -> "Folder":
        """Return a unique subfolder path that is deleted when this process exits."""
        temp_dir = self / uuid4().hex
        file_system, hadoop_path = temp_dir._locate()
        atexit.register(file_system.delete, hadoop_path, True)
        return temp_dir
