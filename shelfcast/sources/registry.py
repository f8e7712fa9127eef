"""Model registry: saved forecast model bundles keyed by an increasing load_id.

Each entry (load_id, created_at, comment, artifact) lies in a folder of its own. A save adds one; a delete notes the id among
the deleted ones and removes the entry's folder and bundle, if this registry object wrote them. What other sessions wrote is
only hidden: their readers may still be at it, and its files are theirs to remove. Ids are never reused: the next id follows
the largest id ever written, deleted ones included, so deleting the newest model leaves a gap.
Bundles saved by this library are Spark ML PipelineModels under `bundles/load_id=N`; their
artifact holds the bundle path.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.sources.layers import layer_exists

REGISTRY_SCHEMA = T.StructType([
    T.StructField("load_id", T.LongType()), T.StructField("created_at", T.TimestampType()),
    T.StructField("comment", T.StringType()), T.StructField("artifact", T.BinaryType()),
])


def latest_entry(entries: DataFrame) -> DataFrame:
    """The entry with the largest load_id (empty for an empty registry)."""
    return entries.orderBy(F.desc("load_id")).limit(1).select("load_id", "created_at", "comment")


class ModelRegistry:
    """A registry folder on shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._made_here: set[str] = set()

    def _stored(self) -> DataFrame:
        """Entries on disk, whether deleted or not."""
        path = f"{self.root}/entries"
        return (self.spark.read.schema(REGISTRY_SCHEMA).parquet(path).select(*REGISTRY_SCHEMA.fieldNames()) if layer_exists(self.spark, path)
                else self.spark.createDataFrame([], REGISTRY_SCHEMA))

    def _deleted(self) -> DataFrame:
        path = f"{self.root}/deleted"
        return self.spark.read.parquet(path) if layer_exists(self.spark, path) else self.spark.createDataFrame([], "load_id long")

    def _append(self, rows: DataFrame) -> None:
        rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in REGISTRY_SCHEMA.fields])
        known = {r.load_id for r in self._stored().select("load_id").collect()}
        rows.write.mode("append").partitionBy("load_id").parquet(f"{self.root}/entries")
        self._made_here |= {f"{self.root}/entries/load_id={r.load_id}" for r in rows.select("load_id").collect() if r.load_id not in known}

    def entries(self) -> DataFrame:
        """Live entries: saved and not deleted."""
        return self._stored().join(self._deleted(), "load_id", "left_anti").select(*REGISTRY_SCHEMA.fieldNames())

    def seed(self, existing: DataFrame) -> None:
        """Start the registry from stored entries (e.g. a registry table exported from another store)."""
        self._append(existing)

    def _next_id(self) -> int:
        top = self._stored().select("load_id").union(self._deleted()).agg(F.max("load_id")).first()[0]
        return int(top or 0) + 1

    def save(self, model, comment: str | None = None) -> int:
        """Save a Spark ML model as a new bundle and entry; returns its load_id."""
        new_id = self._next_id()
        path = f"{self.root}/bundles/load_id={new_id}"
        model.write().overwrite().save(path)
        self._made_here.add(path)
        row = self.spark.createDataFrame(
            [(new_id, dt.datetime.now(dt.timezone.utc), comment, json.dumps({"bundle": path}).encode())], REGISTRY_SCHEMA)
        self._append(row)
        return new_id

    def exists(self, load_id: int) -> bool:
        """Whether an entry with this id is registered."""
        return self.entries().where(F.col("load_id") == load_id).limit(1).count() > 0

    def latest(self) -> DataFrame:
        return latest_entry(self.entries())

    def bundle_path(self, load_id: int) -> str | None:
        row = self.entries().where(F.col("load_id") == load_id).select("artifact").first()
        if row is None or row.artifact is None:
            return None
        try:
            return json.loads(bytes(row.artifact).decode()).get("bundle")
        except (UnicodeDecodeError, ValueError, AttributeError):
            return None

    def load(self, load_id: int | None = None):
        """The PipelineModel of an entry (default: the newest entry saved as a Spark ML bundle)."""
        from pyspark.ml import PipelineModel
        if load_id is None:
            ids = [r.load_id for r in self.entries().select("load_id").orderBy(F.desc("load_id")).collect()]
            for i in ids:
                if self.bundle_path(i):
                    load_id = i
                    break
        path = self.bundle_path(load_id) if load_id is not None else None
        if path is None:
            raise LookupError(f"no loadable model bundle for load_id={load_id}")
        return load_id, PipelineModel.load(path)

    def delete(self, load_id: int) -> None:
        """Remove an entry; its bytes and its bundle go too if this registry object wrote them."""
        written = {f"{self.root}/entries/load_id={load_id}", self.bundle_path(load_id)} & self._made_here
        self.spark.createDataFrame([(load_id,)], "load_id long").coalesce(1).write.mode("append").parquet(f"{self.root}/deleted")
        jvm = self.spark.sparkContext._jvm
        for path in written:
            hpath = jvm.org.apache.hadoop.fs.Path(path)
            hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
        self._made_here -= written
