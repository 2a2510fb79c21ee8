"""The keys that a growing table holds, kept so that looking some up reads little of them.

Keys lie in buckets by their hash, and a lookup reads only the buckets of the keys it asks for. Each batch
adds one segment; every tenth holds the keys of its ten batches, every hundredth those of its hundred, and so
on. A lookup therefore opens at most nine segments per digit of the number of batches. A batch that runs again
writes its own segment anew and changes no other.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsense.sources.tables import table_exists_at


def segments(batches: int) -> list[int]:
    """Segments that together hold the first ``batches`` batches, each named by the number of batches up to its end."""
    ends, end = [], 0
    for power in reversed(range(len(str(batches)))):
        for _ in range(batches // 10**power % 10):
            end += 10**power
            ends.append(end)
    return ends


@dataclass(frozen=True)
class KeyIndex:
    """Text keys under ``path``. ``buckets`` must stay as it is once keys are written.

    More buckets make small batches read less; each batch writes up to one file per bucket.
    """

    path: str
    buckets: int = 64

    def seed(self, keys: DataFrame) -> None:
        """Take over the ``key`` column of a table that exists before the first batch; only the first call counts."""
        if not table_exists_at(keys.sparkSession, f"{self._segment(0)}/_SUCCESS"):
            self._write(keys, 0)

    def add(self, keys: DataFrame, batch_id: int) -> None:
        """Record the ``key`` column of the rows that batch ``batch_id`` (0, 1, 2, ...) stores."""
        end = batch_id + 1
        begin = end - 10 ** (len(str(end)) - len(str(end).rstrip("0")))
        gathered = [s for s in segments(batch_id) if s > begin]
        if gathered:
            keys = keys.select("key").unionByName(self._read(keys.sparkSession, gathered).select("key"))
        self._write(keys, end)

    def candidates(self, keys: DataFrame, batch_id: int) -> DataFrame:
        """Keys held before batch ``batch_id`` in the buckets that the ``key`` column of ``keys`` falls into."""
        asked = [r[0] for r in keys.select(self._bucket().alias("bucket")).distinct().collect()]
        held = self._read(keys.sparkSession, [0, *segments(batch_id)])
        return held.where(F.col("bucket").isin(asked)).select("key")

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("key"), F.lit(self.buckets)).cast("int")

    def _segment(self, end: int) -> str:
        return f"{self.path}/segment={end}"

    def _read(self, spark: SparkSession, ends: list[int]) -> DataFrame:
        reader = spark.read.schema("key string, segment int, bucket int").option("basePath", self.path)
        return reader.parquet(*[self._segment(end) for end in ends])

    def _write(self, keys: DataFrame, end: int) -> None:
        dealt = keys.select("key", self._bucket().alias("bucket")).hint("rebalance", F.col("bucket"))
        dealt.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("bucket").parquet(self._segment(end))
