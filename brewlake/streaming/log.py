"""A table written once per micro-batch, read as its latest state per key."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"


class BatchLog:
    """Rows written per micro-batch under ``<root>/batch_id=<n>``.

    Writing batch ``n`` replaces that folder only, so replaying a batch after
    a restart is idempotent.  :meth:`latest` keeps, for each key, the rows of
    the newest batch that wrote the key; writing all rows of a key in every
    batch that touches it makes deletions visible as well.
    """

    def __init__(self, root: str, schema: T.StructType, partition_by: list[str] | None = None):
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by or []

    def write(self, df: DataFrame, batch_id: int) -> None:
        writer = df.select(*self.schema.fieldNames()).write.mode("overwrite")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(f"{self.root}/{BATCH}={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        """Every written row with its batch_id; no rows before the first batch."""
        full = T.StructType([T.StructField(BATCH, T.LongType())] + self.schema.fields)
        try:
            return spark.read.schema(full).option("basePath", self.root).parquet(self.root)
        except AnalysisException as exc:
            if exc.getCondition() == "PATH_NOT_FOUND":
                return spark.createDataFrame([], full)
            raise

    def latest(self, spark: SparkSession, keys: list[str]) -> DataFrame:
        """Rows of the newest batch per key."""
        rows = self.read(spark)
        newest = F.max(BATCH).over(Window.partitionBy(*keys))
        return rows.withColumn("_newest", newest).where(F.col(BATCH) == F.col("_newest")) \
            .drop("_newest")
