"""Putting finished files and folders in place, on any storage that Spark can write.

Jobs write to a folder of their own first, with Spark's writers, and move what is
complete to where readers look.  Names beginning with an underscore are hidden from
Spark's readers, so nothing half-written is ever seen.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def hidden_folder(root: str) -> str:
    """A fresh name below `root`, on the same storage, that readers pass over."""
    return f"{root.rstrip('/')}/_unfinished/{uuid.uuid4().hex}"


class Storage:
    """The file system that holds `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._gateway = spark.sparkContext._gateway
        conf = spark._jsc.hadoopConfiguration()
        self._fs = self._hadoop.Path(root).getFileSystem(conf)
        self._context = self._hadoop.FileContext.getFileContext(self._path(root).toUri(), conf)

    def _path(self, name: str):
        return self._fs.makeQualified(self._hadoop.Path(name))

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._path(name))

    def folders(self, name: str) -> list[str]:
        """Names of the folders in a folder, none if it is missing."""
        if not self.exists(name):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(self._path(name)) if s.isDirectory())

    def files(self, root: str) -> list[tuple[str, int]]:
        """Name below `root` and size of every file that readers see."""
        if not self.exists(root):
            return []
        top, found = self._path(root).toString().rstrip("/") + "/", []
        walk = self._fs.listFiles(self._path(root), True)
        while walk.hasNext():
            status = walk.next()
            name = status.getPath().toString().removeprefix(top)
            if not any(part.startswith((".", "_")) for part in name.split("/")):
                found.append((name, status.getLen()))
        return sorted(found)

    def move(self, source: str, target: str) -> None:
        """Move a file or folder; a file of the target's name is replaced."""
        kind = getattr(self._hadoop, "Options$Rename")
        how = self._gateway.new_array(kind, 1)
        how[0] = kind.OVERWRITE
        target = self._path(target)
        self._fs.mkdirs(target.getParent())
        self._context.rename(self._path(source), target, how)

    def replace(self, source: str, target: str) -> None:
        """Put the folder `source` in the place of `target`, which stays readable until then.

        The old folder goes to `_replaced` beside it and is kept.  If a run ends just
        between the two moves, `restore` brings it back.
        """
        parent, _, name = target.rstrip("/").rpartition("/")
        aside = f"{parent}/_replaced/{time.time_ns():020d}/{name}"
        if self.exists(target):
            self.move(target, aside)
        try:
            self.move(source, target)
        except Exception:
            self.restore(target)
            raise

    def restore(self, target: str) -> None:
        """Bring back the newest folder that `replace` took from `target`, if nothing came in its place."""
        parent, _, name = target.rstrip("/").rpartition("/")
        if self.exists(target):
            return
        for stamp in reversed(self.folders(f"{parent}/_replaced")):
            if self.exists(f"{parent}/_replaced/{stamp}/{name}"):
                self.move(f"{parent}/_replaced/{stamp}/{name}", target)
                return

    def touch(self, name: str) -> None:
        """An empty file."""
        self._fs.create(self._path(name), True).close()

    def remove_own(self, folder: str) -> None:
        """Remove a folder that `hidden_folder` named in this run."""
        if "/_unfinished/" not in folder:
            raise ValueError(f"{folder} is no unfinished folder")
        self._fs.delete(self._path(folder), True)
