"""Reading text tables and storing intermediate results where every executor finds them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.session import run_folder
from eventide.sources.tables import read_table


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


#: Spark reads up to 4096 rows of a row group at once; with rows of megabytes, groups must stay small.
LARGE_ROWS = {"parquet.block.size": str(16 << 20), "parquet.block.size.row.check.min": "1",
              "parquet.page.size.row.check.min": "1"}


def stored(df: DataFrame, job: str, large_rows: bool = False) -> DataFrame:
    """Writes ``df`` below the cluster's checkpoint folder and reads it back.

    Cuts the lineage: later steps, and tasks repeated after an executor is lost, start from
    the files instead of the whole computation.
    """
    return Scratch(df.sparkSession, job).stored(df, large_rows)


class Scratch:
    """Stored intermediate tables of one computation, each removed once nothing reads it any more."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.job = spark, job
        self._paths: dict[int, tuple[DataFrame, str]] = {}

    def stored(self, df: DataFrame, large_rows: bool = False) -> DataFrame:
        path = run_folder(self.spark, self.job)
        df.write.options(compression="zstd", **(LARGE_ROWS if large_rows else {})).parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(table)] = (table, path)
        return table

    def remove(self, *tables: DataFrame) -> None:
        """Deletes the files of tables that ``stored`` returned."""
        for table in tables:
            _, path = self._paths.pop(id(table))
            place = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(place, True)
