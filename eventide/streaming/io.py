"""Stream sources and a batch-id-committed sink.

``CommittedBatches`` is the sink used from ``foreachBatch``: a micro-batch writes its rows
under ``data/batch_id=<id>`` (overwriting only that partition) and then appends ``<id>`` to
``_commits``. Readers see committed batches only, so a batch is visible whole or not at
all; a retried or replayed batch id rewrites the same partition or is skipped.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader


def _is_file(spark: SparkSession, path: str) -> bool | None:
    """Whether ``path`` is a file (True) or a folder (False) in whatever store it names; None if it is absent."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return store.getFileStatus(place).isFile() if store.exists(place) else None


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None,
                 schema=None) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``folder``: ``name.parquet`` as a file or a folder of part files, or ``name``."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    reader: DataStreamReader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    single = _is_file(spark, path)
    if single is None:
        path = f"{folder.rstrip('/')}/{name}"
    reader = reader.schema(schema or spark.read.parquet(path).schema)
    # A file source reads folders, so a single file is picked out of its own.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder) if single else reader.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


class CommittedBatches:
    """A table written by micro-batches and read as the union of committed ones."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self.data = f"{self.path}/data"
        self.commits = f"{self.path}/_commits"

    def committed_ids(self, spark: SparkSession) -> DataFrame:
        if not path_exists(spark, self.commits):
            return spark.createDataFrame([], "batch_id long")
        return spark.read.parquet(self.commits).select("batch_id").distinct()

    def is_committed(self, spark: SparkSession, batch_id: int) -> bool:
        return self.committed_ids(spark).filter(F.col("batch_id") == batch_id).limit(1).count() > 0

    def part(self, name: str) -> str:
        return f"{self.path}/{name}"

    def write(self, df: DataFrame, batch_id: int, partition_by: tuple[str, ...] = (), part: str = "data") -> None:
        (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id", *partition_by).parquet(self.part(part)))

    def commit(self, spark: SparkSession, batch_id: int) -> None:
        spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("append").parquet(self.commits)

    def read(self, spark: SparkSession, part: str = "data") -> DataFrame | None:
        """Rows of committed batches; None before the first write."""
        ids = self.committed_ids(spark)
        if not path_exists(spark, self.part(part)):
            return None
        # The id list grows with the stream's age, so the join strategy is left to Spark.
        return spark.read.parquet(self.part(part)).join(ids, "batch_id", "left_semi")
