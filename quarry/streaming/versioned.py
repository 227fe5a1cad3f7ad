"""Result tables published once per micro-batch.

Each batch writes its full result to its own folder ``batch_id=<n>`` under
one root, replacing that folder only. A batch replayed after a failure
rewrites its own folder with the same rows, so publishing is idempotent,
and readers take the newest complete batch.

A ``Publisher`` remembers the batch it wrote last, so a running stream
reads its previous result straight from that folder; only the first batch
after a restart lists the root to find where the stream left off.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_if_written(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame | None:
    """The parquet table at ``path``, or None if nothing is there yet; other errors are raised."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        # The second is a folder without files, left by a first write that failed.
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


class Publisher:
    """Writes and reads the per-batch results kept under ``root``.

    Of the results it wrote itself it keeps the newest two: the last one may
    be written again after a failure, and is made from the one before.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._last: int | None = None
        self._own: list[int] = []

    def _folder(self, batch_id: int) -> str:
        return f"{self.root}/batch_id={int(batch_id)}"

    def publish(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as the complete result of batch ``batch_id``."""
        df.write.mode("overwrite").parquet(self._folder(batch_id))
        self.schema = df.schema
        self._last = int(batch_id)
        self._own = [*(b for b in self._own if b != self._last), self._last]
        while len(self._own) > 2:
            self._remove(self._folder(self._own.pop(0)))

    def _remove(self, folder: str) -> None:
        context = self.spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)

    def _listed_ids(self, before: int | None) -> list[int]:
        versions = read_if_written(self.spark, self.root)
        if versions is None:
            return []
        ids = versions.select("batch_id").distinct()
        if before is not None:
            ids = ids.where(F.col("batch_id") < F.lit(int(before)))
        return [r[0] for r in ids.collect()]

    def latest(self, before: int | None = None) -> DataFrame | None:
        """The newest published result (older than batch ``before`` if given)."""
        if self._last is not None and (before is None or self._last < before):
            newest = self._last
        else:
            ids = self._listed_ids(before)
            if not ids:
                return None
            newest = max(ids)
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(self._folder(newest))
