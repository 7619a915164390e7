"""Tables kept as parts that are replaced one at a time, so that a stopped run leaves the earlier copy readable.

A version writes new files only for the parts it changes. It counts once its list of all current
parts has been put in place, which is one rename. Readers follow the newest list. A version that
runs again after its list is in place does nothing. What a later version of the same run
replaces is deleted one version afterwards, so that readers can finish.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

class PartedTable:
    """A Parquet table below ``root``, partitioned by the column ``name``, which ``part`` computes from each row."""

    def __init__(self, spark: SparkSession, root: str, name: str, part: Column, schema: StructType):
        self.spark, self.root, self.name, self.part, self.schema = spark, root.rstrip("/"), name, part, schema
        self._own, self._replaced = set(), []

    def _path(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def versions(self) -> list[int]:
        path, fs = self._path("lists")
        names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
        return sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[0].isdigit())

    def current(self, before: int | None = None) -> dict[str, dict]:
        """Each part's folder and what was noted about it, as of the newest version (below ``before``)."""
        known = [v for v in self.versions() if before is None or v < before]
        if not known:
            return {}
        path, fs = self._path(f"lists/{known[-1]:012d}.json")
        file = fs.open(path)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(file, "UTF-8"))
        finally:
            file.close()

    def read(self, parts: dict[str, dict] | None = None) -> DataFrame:
        """The rows of the given parts, or of all current ones."""
        folders = [f"{self.root}/{p['folder']}" for p in (self.current() if parts is None else parts).values()]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).option("basePath", f"{self.root}/data").parquet(*folders).select(*self.schema.names)

    def write(self, rows: DataFrame, version: int) -> dict[str, dict]:
        """Write rows as new files of a version: each part's folder, files and bytes. Readers do not see them yet."""
        folder = f"data/version={version:012d}"
        rows.withColumn(self.name, self.part).write.mode("overwrite").partitionBy(self.name).parquet(f"{self.root}/{folder}")
        self._own.add(folder)
        (path, fs), parts = self._path(folder), {}
        for status in fs.listStatus(path):
            if status.isDirectory():
                name, size = status.getPath().getName(), fs.getContentSummary(status.getPath())
                parts[name.removeprefix(f"{self.name}=")] = {"folder": f"{folder}/{name}", "files": size.getFileCount(), "bytes": size.getLength()}
        return parts

    def publish(self, version: int, parts: dict[str, dict]) -> None:
        """Make these parts the current ones."""
        before = {p["folder"] for p in self.current(version).values()} - {p["folder"] for p in parts.values()}
        draft, fs = self._path(f"lists/_{version:012d}.json")
        file = fs.create(draft, True)
        file.write(bytearray(json.dumps(parts).encode()))
        file.close()
        if not fs.rename(draft, self._path(f"lists/{version:012d}.json")[0]):
            raise OSError(f"version {version} of {self.root} could not be put in place")
        for old in self._replaced:
            fs.delete(self._path(old)[0], True)
        self._replaced = [f for f in before if f.rsplit("/", 1)[0] in self._own]

    def upsert(self, changed: DataFrame, version: int, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Fold changed rows into the parts they belong to; ``merge`` takes these parts' old rows and the changes."""
        if version in self.versions():
            return
        changed = changed.persist()
        try:
            touched = {str(r[0]) for r in changed.select(self.part).distinct().collect()}
            parts = self.current(version)
            merged = merge(self.read({k: v for k, v in parts.items() if k in touched}), changed)
            self.publish(version, parts | self.write(merged.repartition(self.part), version))
        finally:
            changed.unpersist()
