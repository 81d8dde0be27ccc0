"""Tables stored as numbered versions under one folder.

`VersionedTable` is for small tables, `SplitTable` for those of which a change touches a part.
Each change of a versioned table writes a complete new version `v=<n>` and readers take the
highest version that finished writing (it carries `_SUCCESS`).  Rewriting a
version with the same number is allowed, which makes a replayed batch
harmless.  Works on any Hadoop-compatible file system.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_VERSION = re.compile(r"^v=(\d+)$")


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(conf), p, jvm

    def exists(self) -> bool:
        fs, root, _ = self._fs()
        return bool(fs.exists(root))

    def versions(self) -> list[int]:
        """Committed version numbers, ascending."""
        fs, root, jvm = self._fs()
        if not fs.exists(root):
            return []
        out = []
        for status in fs.listStatus(root):
            m = _VERSION.match(status.getPath().getName())
            if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(m.group(1)))
        return sorted(out)

    def latest_version(self, before: int | None = None) -> int | None:
        vs = [v for v in self.versions() if before is None or v < before]
        return vs[-1] if vs else None

    def read(self, version: int | None = None) -> DataFrame | None:
        v = self.latest_version() if version is None else version
        if v is None:
            return None
        return self.spark.read.parquet(os.path.join(self.path, f"v={v:012d}"))

    def write(self, df: DataFrame, version: int) -> DataFrame:
        target = os.path.join(self.path, f"v={version:012d}")
        df.write.mode("overwrite").parquet(target)
        return self.spark.read.parquet(target)


class SplitTable:
    """A table split by the hash of its key, of which a change rewrites only the parts it touches.

    A change writes the new content of its parts as version n, then an index that
    names the newest version of every part.  Readers follow the newest index, so
    they never see half a change, and writing a version again changes nothing.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str, key: str = "sku", parts: int = 64):
        self.spark, self.schema, self.key, self.parts = spark, schema, key, parts
        self.data = os.path.join(path, "data")
        self.index = VersionedTable(spark, os.path.join(path, "index"))

    def _part(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int")

    def parts_of(self, rows: DataFrame) -> list[int]:
        """The parts that the keys of `rows` fall into."""
        return [r[0] for r in rows.select(self._part()).distinct().collect()]

    def versions(self, before: int | None = None) -> dict[int, int]:
        """The newest version of each part."""
        latest = self.index.latest_version(before)
        return {} if latest is None else {r["part"]: r["version"] for r in self.index.read(latest).collect()}

    def read(self, parts: list[int] | None = None, before: int | None = None) -> DataFrame:
        """The rows of the given parts (all by default), as they were before a version."""
        paths = [self._folder(version, part) for part, version in self.versions(before).items() if parts is None or part in parts]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _folder(self, version: int, part: int) -> str:
        return os.path.join(self.data, f"v={version:012d}", f"part={part}")

    def write(self, rows: DataFrame, parts: list[int], version: int) -> None:
        """Replace the given parts by `rows`, which hold keys of these parts only."""
        target = os.path.join(self.data, f"v={version:012d}")
        rows.withColumn("part", self._part()).hint("rebalance", "part").write.mode("overwrite").partitionBy("part").parquet(target)
        fs, _, jvm = self.index._fs()
        written = {p for p in parts if fs.exists(jvm.org.apache.hadoop.fs.Path(self._folder(version, p)))}
        current = {p: v for p, v in self.versions(version).items() if p not in parts} | dict.fromkeys(written, version)
        self.index.write(self.spark.createDataFrame(list(current.items()), "part int, version bigint").coalesce(1), version)
