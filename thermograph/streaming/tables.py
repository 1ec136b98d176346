"""Versioned tables that streaming queries replace after every micro-batch.

Each micro-batch writes a new version folder ``{root}/v=<number>`` and then points the global
temporary view ``global_temp.<name>`` at it, so SQL readers in any session of
the application switch from one complete version to the next. Numbers rise with every
write, also when a batch runs again or a query starts anew from another checkpoint. After a
restart the last complete version on storage is the current one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from thermograph.session import SharedFolder

KEPT_VERSIONS = 3  # the current one and those that readers may still be on


class PublishedTable:
    def __init__(self, spark: SparkSession, root: str, name: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = name
        self.schema = schema
        self._folder = SharedFolder(spark, self.root)
        self._written: list[int] = []
        complete = [n for n in self._folder.names() if n.startswith("v=") and self._folder.has(f"{n}/_SUCCESS")]
        self.version = int(complete[-1][2:]) if complete else None
        if complete:
            self._publish()

    def _publish(self) -> None:
        self.read().createOrReplaceGlobalTempView(self.name)

    def path(self, version: int) -> str:
        return f"{self.root}/v={version:012d}"

    def replace(self, df: DataFrame) -> None:
        """Write ``df`` as the next version and publish it. Versions that this
        object wrote and that are no longer read are deleted."""
        version = max((int(n[2:]) for n in self._folder.names() if n.startswith("v=")), default=-1) + 1
        df.select(*self.schema.fieldNames()).write.parquet(self.path(version))
        self.version = version
        self._publish()
        self._written.append(version)
        for old in self._written[:-KEPT_VERSIONS]:
            self._folder.remove(f"v={old:012d}")
        self._written = self._written[-KEPT_VERSIONS:]

    def read(self) -> DataFrame:
        """The current version, or an empty table before the first one."""
        if self.version is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path(self.version))

    def publisher(self):
        """A ``foreachBatch`` function that publishes each batch's output."""
        def publish(batch: DataFrame, batch_id: int) -> None:
            self.replace(batch)
        return publish
