"""Session helpers: shared checkpoint folder and per-run scratch folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage, keep streaming state or stage tables write below it.
    """
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return conf.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a folder of this run and read back, for results that several steps read."""
    folder = run_folder(df.sparkSession, job)
    df.write.parquet(folder, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(folder)


# Settings for large clusters: adaptive execution (coalescing, skew-join splitting, runtime
# broadcast choice), shuffle partitions sized by bytes, and a state store that spills.
CLUSTER_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def shuffle_partitions_for(input_bytes: int, partition_bytes: int = 256 * 1024 * 1024, minimum: int = 200) -> int:
    """Initial shuffle partition count so each partition holds about ``partition_bytes``;
    adaptive execution coalesces what turns out smaller."""
    return max(minimum, -(-input_bytes // partition_bytes))


def configure(builder: SparkSession.Builder, input_bytes: int | None = None) -> SparkSession.Builder:
    """Applies ``CLUSTER_CONF`` (and a shuffle partition count when the input size is known)."""
    for k, v in CLUSTER_CONF.items():
        builder = builder.config(k, v)
    if input_bytes:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions_for(input_bytes)))
    return builder
