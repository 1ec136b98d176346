"""Session settings and shared folders.

Jobs that write intermediate or result tables put them under the folder the
cluster names in ``spark.checkpoint.dir``, which every executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time, adaptive execution with
# runtime skew splitting and partition coalescing, and a RocksDB state store
# so streaming state can grow past executor heap.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "thermograph", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings above, overridden by ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Raises when the cluster names none: a machine-local folder would lose
    data when an executor goes away.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach")
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/thermograph/{name}-{uuid.uuid4().hex}"


class SharedFolder:
    """Names below a folder on any storage that Spark reaches."""

    def __init__(self, spark: SparkSession, root: str):
        self._paths = spark._jvm.org.apache.hadoop.fs.Path
        self._root = root.rstrip("/")
        self._files = self._paths(self._root).getFileSystem(spark._jsc.hadoopConfiguration())

    def path(self, name: str) -> str:
        return f"{self._root}/{name}"

    def names(self) -> list[str]:
        """Names directly below the folder, sorted; none if it doesn't exist."""
        if not self._files.exists(self._paths(self._root)):
            return []
        return sorted(x.getPath().getName() for x in self._files.listStatus(self._paths(self._root)))

    def has(self, name: str) -> bool:
        return self._files.exists(self._paths(self.path(name)))

    def create(self, name: str, text: str) -> None:
        """Create a file that readers see in full or not at all; raises if it exists."""
        draft = self._paths(self.path(f"_{name}-{uuid.uuid4().hex}"))
        stream = self._files.create(draft, False)
        stream.write(text.encode())
        stream.close()
        if self.has(name) or not self._files.rename(draft, self._paths(self.path(name))):
            raise FileExistsError(self.path(name))

    def read(self, name: str) -> str:
        """The text of a file."""
        stream = self._files.open(self._paths(self.path(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def remove(self, name: str) -> None:
        """Delete a file or folder that the caller made."""
        self._files.delete(self._paths(self.path(name)), True)
