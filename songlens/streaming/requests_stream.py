"""Seed requests answered as they arrive, against the saved catalog features.

Each micro-batch drops request ids answered (or rejected) by earlier batches
and ids repeated inside the batch, answers the rest in one plan, and writes the
results and rejects to that batch's folders.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlens.config import RecConfig
from songlens.operators import requests as rq
from songlens.plans import recommend as rec
from songlens.plans.store import FeatureStore
from songlens.streaming.common import batch_path, read_batches, stream_table

REJECT_SCHEMA = "query_id string, kind string, reason string"


def seed_stream_query(store: FeatureStore, data_dir: str, cfg: RecConfig, models: rec.Models, root: str,
                      max_files_per_trigger: int | None = None):
    """Start the streaming query (available-now trigger); returns it and the output folders."""
    spark = store.spark
    results_root, rejects_root = os.path.join(root, "results"), os.path.join(root, "rejects")

    def answer(batch: DataFrame, batch_id: int) -> None:
        earlier_results = read_batches(spark, results_root, "query_id string", before=batch_id).select("query_id")
        earlier_rejects = read_batches(spark, rejects_root, REJECT_SCHEMA, before=batch_id).select("query_id")
        prior_ids = earlier_results.unionByName(earlier_rejects).distinct()
        # The batch is checkpointed so the many branches of the answer plan read it once.
        fresh = rq.distinct_requests(batch).join(prior_ids, "query_id", "left_anti").checkpoint(eager=True)
        resolved = rq.resolve_seeds(fresh, store.track_keys())
        rejects = rq.seed_request_rejects(fresh, resolved)
        results = rec.recommend_from_seeds(store, fresh, cfg, models, resolved=resolved)
        results.write.mode("overwrite").parquet(batch_path(results_root, batch_id))
        rejects.write.mode("overwrite").parquet(batch_path(rejects_root, batch_id))

    stream = stream_table(spark, data_dir, "seed_requests", max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(answer)
             .option("checkpointLocation", os.path.join(root, "checkpoint"))
             .trigger(availableNow=True).start())
    return query, results_root, rejects_root


def answer_seed_stream(store: FeatureStore, data_dir: str, cfg: RecConfig = RecConfig(),
                       models: rec.Models | None = None, root: str | None = None) -> DataFrame:
    """Run the stream over everything available and return all answers written so far."""
    models = models or rec.Models.trained(store)
    root = root or os.path.join(store.location, "streams", "seed_requests")
    query, results_root, _ = seed_stream_query(store, data_dir, cfg, models, root)
    query.awaitTermination()
    spark = store.spark
    from songlens.streaming.common import committed_batches
    ids = committed_batches(spark, results_root)
    if not ids:
        return rec.recommend_from_seeds(store, store.raw("seed_requests").where(F.lit(False)), cfg, models)
    return spark.read.parquet(*[batch_path(results_root, b) for b in ids]).select(*rec.RESULT_COLUMNS)
