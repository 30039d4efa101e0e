"""Session helpers: a local session for trials and the shared scratch folder.

Jobs that write intermediate tables (streaming sinks, checkpoints of iterative
algorithms, saved models) put them under the folder the cluster names in
``spark.checkpoint.dir``. That folder must be shared storage on a cluster. Only
on a ``local`` master, where nothing is shared anyway, is a private temporary
folder set when the setting is missing.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

_LOCAL_DEFAULTS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Remove checkpoint files of iterative rounds once no plan refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def local_session(cores: str = "*", app_name: str = "revscope", **conf: str) -> SparkSession:
    """A local session with small shuffle counts, AQE on and the UI off."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in {**_LOCAL_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def scale_settings(shuffle_bytes: int, cores: int, partition_bytes: int = 128 << 20) -> dict[str, str]:
    """Settings sized for a job whose largest shuffle moves ``shuffle_bytes``.

    The initial shuffle partition count gives each partition about
    ``partition_bytes`` (at least two per core), and AQE then
    coalesces small partitions toward the same advisory size and splits skewed
    ones, so partitions stay within executor memory without spilling
    everything. Scans read files in splits of twice that size.
    """
    partitions = max(2 * cores, -(-shuffle_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(2 * partition_bytes),
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; on a local master one is made if unset."""
    current = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return spark.sparkContext.getCheckpointDir() or current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    folder = tempfile.mkdtemp(prefix="revscope-checkpoints-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and return a DataFrame reading it.

    A reliable checkpoint computes its input once for the action and once
    more to write the files unless the input is cached, so the rows are kept
    (memory, then disk) just for the duration of the checkpoint.
    """
    ensure_checkpoint_dir(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()


def written(df: DataFrame, name: str, *partition_columns: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder under the checkpoint folder and read it back."""
    path = scratch_path(df.sparkSession, name)
    df.write.partitionBy(*partition_columns).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint folder for one run."""
    root = ensure_checkpoint_dir(spark)
    return os.path.join(root, "revscope", f"{name}-{uuid.uuid4().hex[:12]}")
