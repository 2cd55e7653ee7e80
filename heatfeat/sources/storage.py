"""File system utilities for the cluster's shared storage.

Output is written to a hidden staging path and renamed on completion. Readers therefore never see
partial output, and an interrupted job can tell which steps have finished. As with streaming
checkpoints, the file system must support atomic renames. Nothing is ever overwritten.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from heatfeat.settings import is_local_mode

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


class SharedPath:
    """A path on any file system that Spark can access."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self._text = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    @property
    def qualified(self) -> str:
        """The normalized, fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    @property
    def parent(self) -> "SharedPath":
        return SharedPath(self.spark, self.qualified.rpartition("/")[0])

    @cached_property
    def _path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _files(self) -> JavaObject:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def children(self) -> list["SharedPath"]:
        """List this directory's non-hidden entries, sorted by name."""
        if not self.exists():
            return []
        names = sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )
        return [self / name for name in names if not name.startswith(("_", "."))]

    def last_numbered(self) -> "SharedPath":
        """Return the highest-numbered child, or the path for number 0 if there are none."""
        return max(
            self.children(),
            key=lambda child: int(child.name),
            default=self / f"{0:06d}",
        )

    def next_numbered(self) -> "SharedPath":
        """Return the path for the next numbered child."""
        return self / f"{int(self.last_numbered().name) + 1:06d}"

    def make_folder(self) -> "SharedPath":
        self._files.mkdirs(self._path)
        return self

    def make_temporary_child(self) -> "SharedPath":
        """Create a subdirectory, deleted when the :func:`scratch_scope` ends or else on exit."""
        temp_dir = (self / f"_scratch-{uuid.uuid4().hex}").make_folder()
        if (scope := _scratch_scope.get()) is None:
            temp_dir._files.deleteOnExit(temp_dir._path)
        else:
            scope.callback(temp_dir._files.delete, temp_dir._path, True)
        return temp_dir

    def rename(self, target: "SharedPath") -> None:
        if target.exists():
            raise FileExistsError(str(target))
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def write_text(self, text: str) -> None:
        """Create a small file, such as a marker or a log."""
        with closing(self._files.create(self._path, False)) as out:
            out.write(bytearray(text.encode()))

    def read_text(self) -> str:
        """Read a small file as text."""
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def assemble(self, parts: Sequence["SharedPath"]) -> None:
        """Create this file by concatenating ``parts``, which must be siblings and may be deleted.

        Uses the file system's native concat if supported, which moves no data. Otherwise, copies
        the bytes through a fixed-size buffer.
        """
        fs, jvm = self._files, self.spark._jvm
        sources = [
            part._path for part in parts if fs.getFileStatus(part._path).getLen()
        ]
        if fs.hasPathCapability(self._path, "fs.capability.paths.concat"):
            gateway = self.spark.sparkContext._gateway
            java_paths = gateway.new_array(jvm.org.apache.hadoop.fs.Path, len(sources))
            java_paths[:] = sources
            self.write_text("")
            fs.concat(self._path, java_paths)
            return
        with closing(fs.create(self._path, False)) as out:
            for source in sources:
                with closing(fs.open(source)) as stream:
                    jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, out, 1 << 20)

    def publish_once(self, write: Callable[["SharedPath"], object]) -> bool:
        """Create this path atomically using ``write``; return False if it already exists."""
        if self.exists():
            return False
        staging_path = self.parent / f"_unfinished-{uuid.uuid4().hex}"
        write(staging_path)
        staging_path.rename(self)
        return True


def shared_root(spark: SparkSession) -> SharedPath:
    """The folder for working data, below the one that ``spark.checkpoint.dir`` names."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="heatfeat-")
    if sc.getCheckpointDir() is None:
        # Register the directory so that later calls reuse it.
        sc.setCheckpointDir(checkpoint_dir)
    return SharedPath(spark, checkpoint_dir) / "heatfeat"


def resolve_work_dir(
    spark: SparkSession, chosen: str | None, purpose: str
) -> SharedPath:
    """Return a job's output directory: ``chosen`` if given, else a new path on shared storage."""
    if chosen is not None:
        return SharedPath(spark, chosen)
    return shared_root(spark) / f"{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once by writing them to a scratch table and reading them back.

    The result survives executor loss and gives the optimizer accurate size statistics.
    """
    return materialize_job(rows.sparkSession, lambda: rows)


def materialize_job(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """:func:`materialize` the result of ``build`` and delete its intermediate scratch tables."""
    path = str(shared_root(spark).make_temporary_child() / "rows")
    with scratch_scope():
        df = build()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created inside the ``with`` block when it exits."""
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield


def write_table(rows: DataFrame, path: SharedPath) -> DataFrame:
    """Write a new Parquet table atomically and return a DataFrame that reads from it."""
    if not path.publish_once(lambda staging_dir: rows.write.parquet(str(staging_dir))):
        raise FileExistsError(str(path))
    return path.spark.read.schema(rows.schema).parquet(str(path))


def read_or_build_table(path: SharedPath, build: Callable[[], DataFrame]) -> DataFrame:
    """Read the table at ``path``, building it first unless an earlier run completed it.

    Scratch tables created by ``build`` are deleted once the table is written.
    """
    if path.exists():
        return path.spark.read.parquet(str(path))
    with scratch_scope():
        return write_table(build(), path)
