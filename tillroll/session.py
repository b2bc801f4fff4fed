"""Session settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for.  Adaptive execution re-plans joins at run
# time (broadcast when a side turns out small, split skewed partitions) and
# coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.legacy.javaCharsets": "true",
}

# Additional settings for a large cluster (about 1000 executors, inputs of
# around 100 TB).  Many initial shuffle partitions that adaptive execution
# coalesces toward the advisory size keep every reduce task within executor
# memory; larger scan splits cut task overhead; a skewed partition is one
# several times the median and above 512 MB.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "512m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
}

# Stored tables take about a quarter less room with this codec than with Spark's default.
TABLE_CODEC = "zstd"


def cluster_builder(app_name: str = "tillroll") -> SparkSession.Builder:
    """A session builder with the recommended and the cluster settings applied;
    the master, resources and ``spark.checkpoint.dir`` come from the launcher."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    for key, value in {**RECOMMENDED_CONF, **CLUSTER_CONF}.items():
        builder = builder.config(key, value)
    return builder


def local_session(app_name: str = "tillroll", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and single-machine runs, with the UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at storage every executor sees.  Only a
    local session without the setting gets a fresh temporary folder, so that
    tests and single-machine runs work out of the box.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="tillroll-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{purpose}-{uuid.uuid4().hex[:12]}")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write a frame to a new folder under the checkpoint root and read it back."""
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path, compression=TABLE_CODEC)
    return df.sparkSession.read.schema(df.schema).parquet(path)
