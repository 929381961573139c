"""A table of one row per key that a stream keeps current, of which each batch rewrites only the parts it touches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songlens.streaming.common import batch_path, latest_version

INDEX_SCHEMA = "part int, batch_id long"


class KeyedTable:
    """Rows dealt by a hash of their key over a fixed number of parts.

    A batch first writes the new rows of the parts it touches, then an index that
    names, for every part, the batch that holds it. The index commits the batch:
    without it the parts are never read, and a batch that runs again starts from
    the index before it. Parts replaced by later batches stay on disk for readers
    of an earlier index. The number of parts is set by the first batch; later
    ones keep to it.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, keys: list[str], parts: int = 256):
        self.spark, self.schema, self.keys, self.parts = spark, schema, keys, parts
        self.rows_root, self.index_root = f"{root}/rows", f"{root}/index"

    def _index(self, before: int | None = None) -> dict[int, int | None]:
        """The batch that holds each part, or None for a part without rows: one entry per part."""
        rows = latest_version(self.spark, self.index_root, INDEX_SCHEMA, before).collect()
        return {row.part: row.batch_id for row in rows} or dict.fromkeys(range(self.parts))

    def _read(self, index: dict[int, int | None]) -> DataFrame:
        paths = [f"{batch_path(self.rows_root, batch)}/part={part}" for part, batch in index.items() if batch is not None]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def current(self) -> DataFrame:
        """All rows as of the last committed batch."""
        return self._read(self._index())

    def upsert(self, batch_id: int, incoming: DataFrame, merge: Callable[[DataFrame], DataFrame]) -> int:
        """Merge rows into the parts that hold their keys and return how many parts that rewrote.

        ``merge`` gets the stored and the incoming rows of these parts and returns one row per key.
        """
        index = self._index(before=batch_id)
        part = F.pmod(F.xxhash64(*self.keys), F.lit(len(index))).cast("int")
        touched = [row[0] for row in incoming.select(part).distinct().collect()]
        if touched:
            stored = self._read({p: index[p] for p in touched})
            merged = merge(stored.unionByName(incoming)).withColumn("part", part)
            merged.repartition("part").write.mode("overwrite").partitionBy("part").parquet(batch_path(self.rows_root, batch_id))
        entries = [(p, batch_id if p in touched else batch) for p, batch in index.items()]
        self.spark.createDataFrame(entries, INDEX_SCHEMA).coalesce(1).write.mode("overwrite").parquet(batch_path(self.index_root, batch_id))
        return len(touched)
