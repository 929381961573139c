"""The feature store: the clean catalog and its per-row feature tables, built once.

Every recommendation, evaluation and report job reads these tables. Each is
computed on first use, written as Parquet under the shared storage folder
(``spark.checkpoint.dir``) and read back, which cuts the lineage: later jobs
start from files, a lost executor recomputes from files, and the text-cleaning
regex chain and the global sort run once per catalog.

Each saved table is logged with the state of the input tables that it depends on
and of the code that defines it. Later runs read it as long as these are the
same: new requests or votes rebuild nothing, new lyric vectors only what is made
of them.
"""

from __future__ import annotations

import hashlib
import threading
from pathlib import Path
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songlens.config import CATALOG_COLUMNS, EMBEDDING_DIM
from songlens.functions.vectors import zeros
from songlens.operators import audio, catalog, embeddings, text_features
from songlens.session import ship_package, storage_root
from songlens.sources.tables import SCHEMAS, read_table, table_path
from songlens.sources.versions import Versions, file_system

MAX_STOP_WORDS = 100_000
CATALOG = ("song_catalog", "stop_words")
FEATURE_CODE = ("config.py", "functions", "operators/audio.py", "operators/catalog.py", "operators/embeddings.py",
                "operators/models.py", "operators/rules.py", "operators/text_encoder.py", "operators/text_features.py")


def table_state(spark: SparkSession, data_dir: str, name: str) -> str:
    """Changes with the name, size or time of any file of an input table."""
    fs, path = file_system(spark, table_path(data_dir, name))
    found = []
    if fs.exists(path):
        files = fs.listFiles(path, True)
        while files.hasNext():
            file = files.next()
            found.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()[:16]


def code_state() -> str:
    """Changes with the code that defines the features."""
    digest = hashlib.sha1()
    root = Path(__file__).parents[1]
    for name in FEATURE_CODE:
        for file in sorted((root / name).glob("*.py")) if (root / name).is_dir() else [root / name]:
            digest.update(file.read_bytes())
    return digest.hexdigest()[:16]


class FeatureStore:
    """Materialized feature tables of one input folder, as it is when the store is opened."""

    _open: dict[tuple[str, str], "FeatureStore"] = {}

    def __init__(self, spark: SparkSession, data_dir: str, location: str | None = None):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        if location is None:
            own = storage_root(spark)  # of this application; the setting names the folder of all
            root = (spark.conf.get("spark.checkpoint.dir", None) or own).rstrip("/")
            folder = str(file_system(spark, self.data_dir)[1])
            location = f"{root}/songlens-store/{hashlib.sha1(folder.encode()).hexdigest()[:16]}"
        self.location = location
        self.inputs = {name: table_state(spark, self.data_dir, name) for name in SCHEMAS}
        self._code = code_state()
        self._paths: dict[str, str] = {}
        self._values: dict[str, object] = {}
        self._building = threading.local()
        # Jobs may build tables from several driver threads: one lock per table name,
        # so a thread builds a table once while others wait only for that table.
        self._guard = threading.Lock()
        self._locks: dict[str, threading.RLock] = {}

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> "FeatureStore":
        """The store of ``data_dir`` for this application, opened anew when an input table has changed."""
        ship_package(spark)
        key = (spark.sparkContext.applicationId, data_dir.rstrip("/"))
        store = cls._open.get(key)
        if store is None or store.spark is not spark or store.inputs != {name: table_state(spark, store.data_dir, name) for name in SCHEMAS}:
            store = cls._open[key] = cls(spark, data_dir)
        return store

    # -- plumbing -------------------------------------------------------------
    def _declared(self, names: tuple[str, ...]) -> None:
        missing = set(names) - set(getattr(self._building, "reads", names))
        if missing:
            raise ValueError(f"{self._building.table} depends on {sorted(missing)}, which its entry in the manifest must name")

    def raw(self, name: str) -> DataFrame:
        self._declared((name,))
        return read_table(self.spark, self.data_dir, name)

    def _name_lock(self, name: str) -> threading.RLock:
        with self._guard:
            return self._locks.setdefault(name, threading.RLock())

    def versions(self, name: str) -> Versions:
        return Versions(self.spark, f"{self.location}/features/{name}")

    def materialize(self, name: str, build, reads: tuple[str, ...] = CATALOG, write: bool = False) -> DataFrame:
        """The table ``name``, made of the input tables ``reads``: a saved version of their present state, or ``build()``, saved now.

        With ``write``, ``build`` takes the path and writes the table there itself.
        """
        self._declared(reads)
        with self._name_lock("table:" + name):
            if name not in self._paths:
                made_of = {"inputs": {table: self.inputs[table] for table in sorted(reads)}, "code": self._code}
                versions, outer = self.versions(name), dict(vars(self._building))
                path = versions.find(**made_of)
                if path is None:
                    self._building.table, self._building.reads = name, reads
                    try:
                        path = versions.publish(build if write else lambda path: build().write.parquet(path), **made_of)
                    finally:
                        vars(self._building).clear()
                        vars(self._building).update(outer)
                self._paths[name] = path
        return self.spark.read.parquet(self._paths[name])

    def manifest(self) -> DataFrame:
        """Every saved version of every feature table: its path, the input tables it was made of with their state, and whether it fits the present ones."""
        fs, folder = file_system(self.spark, f"{self.location}/features")
        names = sorted(status.getPath().getName() for status in fs.listStatus(folder)) if fs.exists(folder) else []
        rows = [(name, entry["path"], entry["inputs"], entry["code"] == self._code and all(self.inputs.get(k) == v for k, v in entry["inputs"].items()))
                for name in names for entry in self.versions(name).log()]
        return self.spark.createDataFrame(rows, "table string, path string, inputs map<string,string>, up_to_date boolean")

    def value(self, name: str, compute):
        """A computed value (model state or a materialized result) kept for the session's later jobs."""
        with self._name_lock("value:" + name):
            if name not in self._values:
                self._values[name] = compute()
            return self._values[name]

    # -- catalog --------------------------------------------------------------
    def stop_words(self) -> list[str]:
        """The stop list (a small fixed table; its size is checked before collecting)."""
        def load():
            words = self.raw("stop_words").select("word").where(F.col("word").isNotNull()).distinct()
            rows = words.limit(MAX_STOP_WORDS + 1).collect()
            if len(rows) > MAX_STOP_WORDS:
                raise ValueError(f"stop list has more than {MAX_STOP_WORDS} words")
            return sorted(r.word for r in rows)
        return self.value("stop_words", load)

    def clean_catalog(self) -> DataFrame:
        """Clean English catalog with ``lyrics_clean`` and a stable ``row_idx``."""
        def write(path: str) -> None:
            # Cleaned once: the range-partitioned sort reads its input twice (sample, then sort).
            steps = [f"{path}-rows", f"{path}-sorted"]
            catalog.clean_rows(self.raw("song_catalog"), self.stop_words()).write.parquet(steps[0])
            catalog.sort_and_tag(catalog.long_enough(self.spark.read.parquet(steps[0])), CATALOG_COLUMNS).write.parquet(steps[1])
            catalog.finalize_clean_catalog(catalog.attach_row_index(self.spark.read.parquet(steps[1]))).write.parquet(path)
            for step in steps:
                fs, made = file_system(self.spark, step)
                fs.delete(made, True)
        return self.materialize("clean_catalog", write, write=True)

    def n_rows(self) -> int:
        return self.value("n_rows", lambda: self.clean_catalog().count())

    def track_keys(self) -> DataFrame:
        from songlens.functions.text import canonical_key, lookup_key, seed_label

        def build():
            c = self.clean_catalog()
            name, artist = F.col("track_name"), F.col("track_artist")
            missing = name.isNull() | artist.isNull()
            return c.select(
                "row_idx",
                F.when(~missing, seed_label(name, artist)).alias("label"),
                F.when(~missing, lookup_key(name, artist)).alias("lookup_key"),
                F.when(~missing, canonical_key(name, artist)).alias("canonical_key"))
        return self.materialize("track_keys", build)

    def item_attributes(self) -> DataFrame:
        """Per-row attributes used by scoring and selection (keys, genre, artist, ids)."""
        from songlens.functions.text import unicode_trim

        def build():
            c = self.clean_catalog().select("row_idx", "track_id", "track_name", "track_artist",
                                            "playlist_id", "playlist_genre", "playlist_subgenre",
                                            "track_popularity")
            keys = self.track_keys()
            tid = unicode_trim(F.col("track_id"))
            dedupe = F.coalesce(F.col("canonical_key"),
                                F.when(tid != "", F.concat(F.lit("id:"), tid)))
            return c.join(keys, "row_idx").withColumn("dedupe_key", dedupe)
        return self.materialize("item_attributes", build)

    # -- text features --------------------------------------------------------
    def token_sets(self) -> DataFrame:
        return self.materialize("token_sets", lambda: text_features.token_sets(self.clean_catalog()))

    def row_terms(self) -> DataFrame:
        return self.materialize("row_terms", lambda: text_features.row_term_counts(self.clean_catalog()))

    def vocabulary(self) -> DataFrame:
        return self.materialize("vocabulary", lambda: text_features.ngram_vocabulary(
            self.row_terms(), self.n_rows()))

    def bow(self) -> DataFrame:
        return self.materialize("bow", lambda: text_features.bow_postings(self.row_terms(), self.vocabulary()))

    def tfidf(self) -> DataFrame:
        return self.materialize("tfidf", lambda: text_features.tfidf_postings(self.row_terms(), self.vocabulary()))

    def tfidf_rows(self) -> DataFrame:
        return self.materialize("tfidf_rows", lambda: text_features.tfidf_rows(self.row_terms(), self.vocabulary()))

    def bow_rows(self) -> DataFrame:
        return self.materialize("bow_rows", lambda: text_features.bow_rows(self.row_terms(), self.vocabulary()))

    # -- audio ----------------------------------------------------------------
    def audio_medians(self) -> DataFrame:
        return self.materialize("audio_medians", lambda: audio.exact_medians(self.clean_catalog()))

    def audio_scaler(self) -> dict:
        """Fitted medians and (mean, sd) per audio column: bounded model state."""
        def fit():
            medians = {r.feature: r.median for r in self.audio_medians().collect()}
            _, stats = audio.fill_and_standardize(self.clean_catalog(), medians)
            return {"medians": medians, "stats": stats}
        return self.value("audio_scaler", fit)

    def audio_zscores(self) -> DataFrame:
        def build():
            scaler = self.audio_scaler()
            df, _ = audio.fill_and_standardize(self.clean_catalog(), scaler["medians"], scaler["stats"])
            return df
        return self.materialize("audio_zscores", build)

    # -- sentence vectors -----------------------------------------------------
    def encoder_output(self) -> tuple[DataFrame, DataFrame]:
        return embeddings.split_encoder_output(self.raw("lyric_embeddings"))

    def lyric_vectors(self) -> DataFrame:
        def build():
            valid, _ = self.encoder_output()
            return embeddings.attach_vectors(self.clean_catalog(), embeddings.current_vectors(valid))
        return self.materialize("lyric_vectors", build, (*CATALOG, "lyric_embeddings"))

    def encoder_vectors(self, encoder: str) -> DataFrame:
        """Each row's lyric vector from one named encoder, zeros where it has none."""
        def build():
            vectors = embeddings.encoder_vectors(self.raw("lyric_embeddings"), "track_id", encoder)
            return (self.clean_catalog().select("row_idx", "track_id").join(vectors, "track_id", "left")
                    .select("row_idx", F.coalesce("vector", zeros(EMBEDDING_DIM)).alias("vector")))
        return self.materialize("encoder_vectors_" + quote(encoder, safe=""), build, (*CATALOG, "lyric_embeddings"))

    def word_weights(self, texts: DataFrame) -> DataFrame:
        """The vector that each vocabulary term adds to a text's, learned once a catalog from ``texts`` with known vectors."""
        from songlens.operators.text_encoder import learn_word_weights

        def build():
            terms = self.vocabulary().select("term_id", "term").orderBy("term_id").toPandas()  # at most max_features rows
            terms["weights"] = learn_word_weights(texts, len(terms)).tolist() if len(terms) else []
            return self.spark.createDataFrame(terms, "term_id int, term string, weights array<double>")
        return self.materialize("word_weights", build, (*CATALOG, "lyric_embeddings"))

    def lyric_vector_rejects(self) -> DataFrame:
        return self.materialize("lyric_vector_rejects", lambda: self.encoder_output()[1], ("lyric_embeddings",))

    # -- learned models ----------------------------------------------------------
    def word_vectors(self) -> DataFrame:
        from songlens.operators import models
        return self.materialize("word_vectors", lambda: models.word_vectors_fit(self.clean_catalog()))

    def doc_word_vectors(self) -> DataFrame:
        from songlens.operators import models
        return self.materialize("doc_word_vectors", lambda: models.doc_word_vectors(
            self.clean_catalog(), self.word_vectors()))

    def clusters(self) -> DataFrame:
        from songlens.operators import models
        return self.materialize("audio_clusters", lambda: models.audio_clusters(self.audio_zscores())[0])

    def outliers(self) -> DataFrame:
        from songlens.operators import models
        return self.materialize("isolation_outliers", lambda: models.isolation_forest(self.audio_zscores()))

    def sentence_vectors(self, encoder_factory) -> DataFrame:
        """Cleaned lyrics encoded by a caller's encoder (one table per encoder factory)."""
        name = "sentence_vectors_" + getattr(encoder_factory, "__name__", "encoder").lower()
        return self.materialize(name, lambda: embeddings.sentence_embedding(
            self.clean_catalog().select("row_idx", "lyrics_clean"), encoder_factory).drop("lyrics_clean"))

    # -- co-occurrence rules -------------------------------------------------------
    def cooccurrence(self) -> DataFrame:
        from songlens.operators import rules
        return self.materialize("cooccurrence", lambda: rules.cooccurrence_counts(self.clean_catalog()))

    def rules(self) -> DataFrame:
        from songlens.operators import rules
        # Saved keyed by track_id: one track's rules sit together, in rank order.
        return self.materialize("association_rules", lambda: rules.association_rules(self.clean_catalog())
                                .repartition("track_id").sortWithinPartitions("track_id", "rule_rank"))
