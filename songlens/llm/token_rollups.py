"""Token totals by source, language and tokenizer version, kept current by signed changes."""

from __future__ import annotations

import json
import time

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songlens.llm.tables import new_folder
from songlens.sources.versions import file_system

GROUP = ["source", "lang", "tokenizer"]
COUNTS = "doc_id long, revision long, source string, lang string, tokenizer string, n_tokens long"
TOTALS = "source string, lang string, tokenizer string, n_docs long, n_tokens long"
PATIENCE = 10  # seconds to wait for the content of a log entry that is just being written


class TokenRollups:
    """A store of batches, committed one after the other by numbered log entries that name their files.

    Every batch adds the documents' new counts and what they change in the
    totals. Files of a batch that was never committed are not read, and a batch
    id that is committed already changes nothing, so that any batch can be sent
    again. An entry's number can be taken once only: of two writers that commit at
    the same time, the later one computes its batch again on top of the other's.
    After ``merge_after`` batches, their counts and totals are merged into one
    entry, from which readers start.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, merge_after: int = 32):
        """Open the store in ``folder``, or make a new one in the shared folder."""
        self.spark, self.merge_after = spark, merge_after
        self.folder = folder or new_folder(spark, "token-rollups")

    def _log(self) -> tuple[list[dict], int]:
        """All entries, oldest first, and the next free number. An entry left empty by a writer that was stopped is skipped."""
        fs, folder = file_system(self.spark, f"{self.folder}/log")
        until = time.monotonic() + PATIENCE
        while True:
            names = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
            if not names:
                return [], 0
            rows = self.spark.read.text(f"{self.folder}/log").select("value", "_metadata.file_name").collect()
            if len(rows) >= len(names) or time.monotonic() > until:
                return [json.loads(row.value) for row in sorted(rows, key=lambda row: row.file_name)], int(max(names)) + 1
            time.sleep(0.5)

    def _append(self, number: int, **entry) -> bool:
        """Add an entry under a number; false if another writer took it."""
        fs, target = file_system(self.spark, f"{self.folder}/log/{number:012d}")
        try:
            stream = fs.create(target, False)
        except Py4JJavaError as error:
            if "AlreadyExists" in error.java_exception.getClass().getName():
                return False
            raise
        stream.write(json.dumps(entry).encode())
        stream.close()
        return True

    def _committed(self, kind: str, schema: str, log: list[dict]) -> DataFrame:
        start = max((i for i, entry in enumerate(log) if entry["merged"]), default=0)
        paths = [entry[kind] for entry in log[start:]]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def counts(self, log: list[dict] | None = None) -> DataFrame:
        """Each document's newest count; a null count stands for a deleted document."""
        rest = [c.split()[0] for c in COUNTS.split(", ")[1:]]
        newest = F.max(F.struct(*rest)).alias("newest")
        return self._committed("counts", COUNTS, self._log()[0] if log is None else log).groupBy("doc_id").agg(newest).select("doc_id", "newest.*")

    def totals(self, log: list[dict] | None = None) -> DataFrame:
        """Documents and tokens of each group that has documents."""
        return self._committed("totals", TOTALS, self._log()[0] if log is None else log).groupBy(*GROUP) \
            .agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")).where("n_docs <> 0")

    def _apply(self, changes: DataFrame, log: list[dict]) -> dict[str, str]:
        """Write what a batch changes in the counts and totals of ``log``, and return where."""
        names = [c.split()[0] for c in COUNTS.split(", ")]
        changes = changes.select(*names).where("doc_id IS NOT NULL AND revision IS NOT NULL").groupBy("doc_id").agg(F.max(F.struct(*names[1:])).alias("new"))
        old = self.counts(log).select("doc_id", F.struct(*names[1:]).alias("old"))
        applied = changes.join(old, "doc_id", "left").where("old IS NULL OR new.revision > old.revision")
        paths = {kind: new_folder(self.spark, "token-rollups-batch") for kind in ("counts", "totals")}
        applied.select("doc_id", "new.*", F.col("old").alias("_old")).write.parquet(paths["counts"])
        written = self.spark.read.parquet(paths["counts"])
        signed = written.select(*GROUP, F.lit(1).alias("sign"), "n_tokens").union(
            written.select(*[f"_old.{c}" for c in GROUP], F.lit(-1), "_old.n_tokens")).where("n_tokens IS NOT NULL")
        signed.groupBy(*GROUP).agg(F.sum(F.col("sign").cast("long")).alias("n_docs"), F.sum(F.col("sign") * F.col("n_tokens")).alias("n_tokens")) \
            .write.parquet(paths["totals"])
        return paths

    def commit(self, batch_id: str, changes: DataFrame) -> bool:
        """Apply inserted, revised and deleted (null ``n_tokens``) counts; false if the batch was committed before.

        Of several changes to a document the highest revision counts (of equal
        revisions the greatest source, language, tokenizer version and count), and
        one that is not above the stored revision is left out. Changes without a
        document id or revision are left out too. Null sources, languages and
        tokenizer versions make groups of their own.
        """
        while True:
            log, number = self._log()
            if any(entry["batch_id"] == batch_id and not entry["merged"] for entry in log):
                return False
            if self._append(number, batch_id=batch_id, merged=False, **self._apply(changes, log)):
                break
        if next((i for i, entry in enumerate(reversed(log)) if entry["merged"]), len(log)) + 1 >= self.merge_after:
            self.merge()
        return True

    def merge(self) -> bool:
        """Merge all batches into one entry; false, and nothing changes, if another writer committed meanwhile."""
        log, number = self._log()
        paths = {kind: new_folder(self.spark, "token-rollups-merged") for kind in ("counts", "totals")}
        self.counts(log).write.parquet(paths["counts"])
        self.totals(log).write.parquet(paths["totals"])
        return self._append(number, batch_id=None, merged=True, **paths)
