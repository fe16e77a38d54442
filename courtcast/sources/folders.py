"""Folder operations on any Hadoop-compatible file system.

Output is never deleted. A rerun archives the previous output in a sibling ``_replaced`` folder,
which Spark's readers ignore. Cleanup is left to the storage's retention policy.
"""

from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession

from courtcast.execution import get_checkpoint_root

REPLACED_FOLDER = "_replaced"


@dataclass(frozen=True)
class Folder:
    """A path that may not exist yet. ``folder / name`` returns a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        if name in ("", ".", "..") or "/" in name:
            raise ValueError(f"Not the name of an entry inside a folder: {name!r}")
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self._hadoop_path.getName()

    @property
    def absolute_path(self) -> str:
        return self._file_system.makeQualified(self._hadoop_path).toString()

    @property
    def parent(self) -> "Folder":
        absolute_folder = Folder(self.spark, self.absolute_path)
        return Folder(self.spark, absolute_folder._hadoop_path.getParent().toString())

    @property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def find(self, pattern: str) -> list[tuple[str, ...]]:
        """Return the sorted glob matches, each as a tuple of path segments below this folder."""
        depth = pattern.count("/") + 1
        matches = self._file_system.globStatus(
            Folder(self.spark, f"{self.path}/{pattern}")._hadoop_path
        )
        paths = (status.getPath().toString() for status in matches or ())
        return sorted(tuple(path.split("/")[-depth:]) for path in paths)

    def mark(self, name: str) -> None:
        """Create an empty marker file called ``name`` in this folder."""
        self._file_system.create((self / name)._hadoop_path).close()

    def move_to(self, target: "Folder") -> None:
        """Move this folder to ``target``, archiving any existing target first."""
        if target.exists():
            target.set_aside()
        self._file_system.mkdirs(target.parent._hadoop_path)
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def set_aside(self) -> None:
        """Archive this folder under the sibling ``_replaced`` folder, which readers ignore."""
        self.move_to(self.parent / REPLACED_FOLDER / uuid4().hex / self.name)

    def staging(self) -> "Folder":
        """Return a unique, hidden sibling path for staging incomplete output."""
        return self.parent / f"_staging-{uuid4().hex}"

    def replace(self, write_fn: Callable[[str], None]) -> None:
        """Overwrite this folder via ``write_fn(path)``, keeping old output until it completes."""
        if self.exists():
            staging = self.staging()
            write_fn(staging.path)
            staging.move_to(self)
        else:
            write_fn(self.path)


class ScratchFolder(Folder):
    """A temporary folder owned by the current run, and so the only kind that it may delete."""

    def discard(self) -> None:
        self._file_system.delete(self._hadoop_path, True)


def create_scratch_folder(spark: SparkSession, prefix: str) -> ScratchFolder:
    """Return a unique scratch folder under the cluster's shared checkpoint directory."""
    unique_folder = (
        Folder(spark, get_checkpoint_root(spark))
        / "courtcast"
        / f"{prefix}-{uuid4().hex}"
    )
    return ScratchFolder(spark, unique_folder.path)
