"""SparkSession construction and shared-folder helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 << 20),
    "spark.sql.files.maxPartitionBytes": str(128 << 20),
    # Page parsing and the band kernel cost much CPU per shuffled byte, so
    # small shuffles keep several partitions; large ones are unaffected.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(256 << 10),
}

TARGET_PARTITION_BYTES = 128 << 20

# Price input of one task.  Each price day becomes eight multiples and 24 upside rows, which take 20 times the memory or more.
TASK_INPUT_BYTES = 4 << 20


def cluster_settings(input_bytes: int, total_cores: int,
                     target_partition_bytes: int = TARGET_PARTITION_BYTES) -> dict:
    """Settings for a cluster run over ``input_bytes`` of Parquet input.

    The initial shuffle partition count gives each partition about
    ``target_partition_bytes`` of input (the largest shuffles, the price
    merge and the as-of window, carry about as much as they read), and at
    least three waves of tasks; adaptive execution then coalesces small
    partitions and splits skewed ones.
    """
    partitions = max(3 * total_cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
    }


def get_session(app: str = "factorlake", master: str | None = None,
                shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs rely on.

    Partition-column type inference is off so that company codes stored in
    folder names keep their leading zeros.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder.

    The folder named by ``spark.checkpoint.dir`` (or set through
    ``setCheckpointDir``) is used as is.  Only a local-mode session without
    one gets a fresh folder of its own under the system temp folder.
    """
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return jsc.sc().getCheckpointDir().get()
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="factorlake-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    return jsc.sc().getCheckpointDir().get()


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared checkpoint folder."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"


def partitions_by_size(df: DataFrame, bytes_each: int = TASK_INPUT_BYTES) -> int:
    """Partitions that leave each about `bytes_each` of the files `df` comes from, however large they are.

    Small input is still spread over the cores.  Without files, the session's
    number of shuffle partitions.
    """
    spark = df.sparkSession
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for name in df.inputFiles():
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(name))
        total += path.getFileSystem(conf).getFileStatus(path).getLen()
    if not total:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(-(-total // bytes_each), min(-(-total // (256 << 10)), spark.sparkContext.defaultParallelism))


def cpu_count() -> int:
    return os.cpu_count() or 1
