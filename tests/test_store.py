"""Saved features outlive the session objects that made them, and follow only the tables they are made of."""

import os
import shutil
import threading

import pytest
from pyspark.sql import functions as F

from songlens.plans import jobs
from songlens.plans.outputs import save_table
from songlens.plans.store import FeatureStore
from songlens.sources.versions import Versions


@pytest.fixture()
def tables(data_root, tmp_tables):
    for name in ["song_catalog", "stop_words", "lyric_embeddings", "seed_requests", "track_feedback"]:
        shutil.copyfile(os.path.join(data_root, "sf0.001", f"{name}.parquet"), os.path.join(tmp_tables, f"{name}.parquet"))
    return tmp_tables


def _change(spark, data_root, folder, name, n):
    spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet")).limit(n).toPandas() \
        .to_parquet(os.path.join(folder, f"{name}.parquet"), coerce_timestamps="us")


def test_features_are_rebuilt_only_when_their_own_inputs_change(spark, data_root, tables):
    store = FeatureStore.open(spark, tables)
    files = {name: sorted(build(store).inputFiles()) for name, build in
             {"catalog": FeatureStore.clean_catalog, "keys": FeatureStore.track_keys, "vectors": FeatureStore.lyric_vectors}.items()}
    assert FeatureStore.open(spark, tables) is store
    rows = store.clean_catalog().count()

    _change(spark, data_root, tables, "seed_requests", 3)
    _change(spark, data_root, tables, "track_feedback", 3)
    later = FeatureStore.open(spark, tables)
    for name in ["clean_catalog", "track_keys", "lyric_vectors"]:
        assert later.materialize(name, lambda: 1 / 0, tuple(later.versions(name).log()[-1]["inputs"]))
    assert later.raw("seed_requests").count() == 3

    _change(spark, data_root, tables, "lyric_embeddings", 20)
    later = FeatureStore.open(spark, tables)
    assert sorted(later.clean_catalog().inputFiles()) == files["catalog"] and sorted(later.track_keys().inputFiles()) == files["keys"]
    assert sorted(later.lyric_vectors().inputFiles()) != files["vectors"]

    # The same session notices a changed catalog; what was read before stays readable.
    before = jobs.clean_catalog(spark, tables)
    _change(spark, data_root, tables, "song_catalog", 20)
    assert jobs.clean_catalog(spark, tables).count() < rows == before.count()
    manifest = jobs.feature_manifest(spark, tables)
    assert [r.up_to_date for r in manifest.where("table = 'clean_catalog'").collect()] == [False, True]
    assert not manifest.where("table = 'track_keys'").first().up_to_date


def test_a_folder_can_be_named_by_a_file_system_path(spark, tables):
    assert jobs.clean_catalog(spark, f"file://{tables}/").count() == jobs.clean_catalog(spark, tables).count()
    assert FeatureStore(spark, f"file://{tables}").location == FeatureStore(spark, tables).location


def test_a_feature_must_name_what_it_reads(spark, tables):
    store = FeatureStore(spark, tables)
    with pytest.raises(ValueError, match="lyric_embeddings"):
        store.materialize("undeclared", lambda: store.raw("lyric_embeddings"))
    assert store.raw("lyric_embeddings").count() > 0


def test_a_stream_goes_on_after_new_arrivals(spark, data_root, tables):
    votes = os.path.join(data_root, "sf0.001", "track_feedback.parquet")
    folder = os.path.join(tables, "arrivals")
    os.makedirs(os.path.join(folder, "track_feedback.parquet"))
    rows = spark.read.parquet(votes)
    for part in (0, 1):
        rows.where(F.col("event_id") % 2 == part).toPandas().to_parquet(os.path.join(folder, "track_feedback.parquet", f"part{part}.parquet"), coerce_timestamps="us")
        current = jobs.feedback_stream_upsert(spark, folder).count()
    root = f"{FeatureStore.open(spark, folder).location}/streams/feedback_votes/checkpoint/commits"
    assert sorted(n for n in os.listdir(root.removeprefix("file:")) if n.isdigit()) == ["0", "1"]
    assert current == jobs.latest_feedback(spark, folder).count()


def test_the_version_before_stays_and_older_ones_go(spark, tmp_tables):
    store = FeatureStore(spark, tmp_tables, location=os.path.join(tmp_tables, "store"))
    saved = [save_table(store, spark.range(n), "report") for n in (3, 4, 5)]
    assert [t.count() for t in saved[1:]] == [4, 5]
    assert len([f for f in os.listdir(os.path.join(tmp_tables, "store", "outputs", "report")) if f != "_log"]) == 2


def test_unfinished_versions_are_never_current(spark, tmp_tables):
    versions = Versions(spark, os.path.join(tmp_tables, "numbers"))

    def fail(path):
        spark.range(3).write.parquet(path)
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        versions.publish(fail)
    assert versions.find() is None
    versions.publish(spark.range(4).write.parquet, made_of="a")
    with open(os.path.join(tmp_tables, "numbers", "_log", "000000000001"), "w"):
        pass
    assert spark.read.parquet(versions.find()).count() == 4 and versions.find(made_of="b") is None


def test_simultaneous_writers_each_get_an_entry(spark, tmp_tables):
    versions = Versions(spark, os.path.join(tmp_tables, "numbers"))
    threads = [threading.Thread(target=versions.publish, args=(spark.range(n).write.parquet,), kwargs={"n": n}) for n in range(4)]
    for thread in threads:
        thread.start()
    for thread in threads:
        thread.join()
    assert len(os.listdir(os.path.join(tmp_tables, "numbers", "_log"))) >= 4 and len(versions.log()) == 2
