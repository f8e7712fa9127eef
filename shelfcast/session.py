"""Spark session helpers and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "shelfcast") -> SparkSession:
    """Session with the settings the jobs assume: UTC clock, AQE on, no web UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def size_for_input(spark: SparkSession, input_bytes: int, target_partition_bytes: int = 256 << 20) -> int:
    """Size shuffles and scan splits for an input of input_bytes (e.g. the panel's Parquet size).

    Shuffle partitions are set so each holds about target_partition_bytes before AQE coalesces
    small ones or splits skewed ones; scan splits get the same target. Returns the partition count.
    """
    partitions = max(spark.sparkContext.defaultParallelism, -(-input_bytes // target_partition_bytes))
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(target_partition_bytes))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(target_partition_bytes // 2))
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return partitions


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir (cluster-wide, survives executor loss).

    In local mode, where executors and driver share one machine, an unset directory is replaced
    by a fresh temporary folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        conf_root = spark.conf.get("spark.checkpoint.dir", None)
        if conf_root:
            sc.setCheckpointDir(conf_root)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfcast-checkpoints-"))
        else:
            raise RuntimeError("spark.checkpoint.dir is not set; the jobs need a shared folder for layers and checkpoints")
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/shelfcast-work/{job}-{uuid.uuid4().hex[:12]}"


def stored(rows: DataFrame) -> DataFrame:
    """The rows, written to a fresh work folder as Parquet and read from there.

    Cuts the lineage as a checkpoint does, but compressed: a checkpoint of a large panel takes many times its size.
    """
    path = new_work_dir(rows.sparkSession, "stored")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
