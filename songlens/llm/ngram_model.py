"""An n-gram language model in memory-mapped trie levels, built and queried by Spark tasks.

Level 1 holds the words, level 2 the words that follow each word, level 3 the
words that follow each pair. The children of a node lie side by side, sorted;
Elias-Fano coded pointers say where they begin, and a search for the successor
of a word among them finds a continuation. Each shard holds the words of one
range of hashes with all that follows them, in a file that tasks map.
"""

from __future__ import annotations

import json
import math
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlens.llm.tables import new_folder
from songlens.llm.text_arrays import LOWER, NOT_SPACE, find_words, hash_words, utf8_runs

END = np.uint64(0)
DISCOUNT = 0.5
STEP = 1 / 32  # of the quantised base-10 logarithms, from 0 down to -8
CHUNK = 1 << 21


def quantised(p: np.ndarray) -> np.ndarray:
    """Probabilities as one byte each, rounded down so that sums stay below one."""
    return np.minimum(np.ceil(-np.log10(np.maximum(p, 1e-8)) / STEP - 1e-6), 255).astype(np.uint8)


_PROBABILITY = np.append(10.0 ** (-STEP * np.arange(255)), 0.0)


def elias_fano(values: np.ndarray) -> dict[str, np.ndarray]:
    """Non-decreasing integers as whole low bytes, and unary coded high parts with a count of ones before each word."""
    size = max(0, round(math.log2(max(1, int(values[-1]) / len(values))) / 8))
    high = (values >> (8 * size)) + np.arange(len(values))
    bits = np.zeros((int(high[-1]) // 64 + 1) * 64, np.uint8)
    bits[high] = 1
    words = np.packbits(bits, bitorder="little").view("<u8")
    before = np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)[:-1]))
    low = values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :size]
    return {"low": np.ascontiguousarray(low), "high": words, "before": before}


def elias_fano_get(coded: dict[str, np.ndarray], index: np.ndarray) -> np.ndarray:
    """The values at ``index``: the place of its one in the high bits, joined with its low bytes."""
    word = np.searchsorted(coded["before"], index, "right") - 1
    rank, bits, place = index - coded["before"][word], coded["high"][word], word * 64
    for width in (32, 16, 8, 4, 2, 1):
        low = bits & np.uint64((1 << width) - 1)
        ones = np.bitwise_count(low)
        further = rank >= ones
        rank = rank - ones * further
        bits = np.where(further, bits >> np.uint64(width), low)
        place = place + width * further
    out = place - index
    for k in reversed(range(coded["low"].shape[1])):
        out = (out << 8) | coded["low"][index, k]
    return out


def _store(path: str) -> tuple[FileSystem, str]:
    """The file system and path of an address as Spark writes it, such as file:/folder."""
    return FileSystem.from_uri(f"file://{path[5:]}" if path.startswith("file:/") and not path.startswith("file://") else path)


def write_level(folder: str, arrays: dict[str, np.ndarray]) -> str:
    """Write arrays into one file of its own name, so that a repeated task never touches another's file."""
    path, head, at = f"{folder}/{uuid.uuid4().hex}.level", {}, 0
    for name, array in arrays.items():
        head[name] = (array.dtype.str, array.shape, at)
        at += -(-array.nbytes // 8) * 8
    files, local = _store(path)
    files.create_dir(local.rpartition("/")[0], recursive=True)
    with files.open_output_stream(local) as out:
        text = json.dumps(head).encode()
        text += b" " * (-len(text) % 8)
        out.write(np.int64(len(text)).tobytes() + text)
        for array in arrays.values():
            out.write(array.tobytes() + bytes(-array.nbytes % 8))
    return path


@lru_cache(None)
def map_level(path: str) -> dict[str, np.ndarray]:
    """Map a level file; from a remote store it is first copied to an unnamed temporary file."""
    files, local = _store(path)
    if isinstance(files, LocalFileSystem):
        data = np.memmap(local, np.uint8, "r")
    else:
        with tempfile.TemporaryFile() as copy, files.open_input_stream(local) as source:
            while part := source.read(1 << 20):
                copy.write(part)
            copy.flush()
            data = np.memmap(copy, np.uint8, "r")
    size = int(data[:8].view(np.int64)[0])
    return {name: data[8 + size + at:8 + size + at + np.dtype(kind).itemsize * math.prod(shape)].view(kind).reshape(shape)
            for name, (kind, shape, at) in json.loads(data[8:8 + size].tobytes()).items()}


def _pointers(level: dict[str, np.ndarray], name: str) -> dict[str, np.ndarray]:
    return {k: level[f"{name}_{k}"] for k in ("low", "high", "before")}


def tokens(texts: pa.Array, limit: int = CHUNK) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Hashes of the lower-cased words of consecutive texts, each text closed by an end, and the text of each."""
    for data, offsets in utf8_runs(texts, limit):
        data, n = LOWER[data], len(offsets) - 1
        start, end, text_of = find_words(data, offsets, NOT_SPACE)
        last = np.searchsorted(text_of, np.arange(n), "right")
        yield np.insert(hash_words(data, start, end), last, END), np.insert(text_of, last, np.arange(n)), n


def _packed(values: np.ndarray) -> bytes:
    """Compressed byte planes: the high bytes of small or sorted numbers take next to no room."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def _unpacked(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    size = np.dtype(kind).itemsize
    return [np.ascontiguousarray(np.frombuffer(zstandard.decompress(x.as_py()), np.uint8).reshape(size, -1).T).reshape(-1).view(kind) for x in column]


def _sums(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their counts."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate((keys[:1] == keys[:1], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


@dataclass
class NgramModel:
    """Where the levels lie, and what is needed to look words up; a few numbers for each shard."""
    words: list[str]
    first_id: np.ndarray
    n_tokens: int
    continuations: list[str | None]

    @property
    def n_words(self) -> int:
        return int(self.first_id[-1])

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word ids (-1: unknown) and training counts."""
        distinct, back = np.unique(hashes, return_inverse=True)
        ids, counts = np.full(len(distinct), -1), np.zeros(len(distinct), np.int64)
        edges = np.searchsorted(distinct, _shard_starts(len(self.words)))
        for shard, (first, last) in enumerate(zip(edges, np.append(edges[1:], len(distinct)))):
            if last > first and self.words[shard]:
                level = map_level(self.words[shard])
                at = np.minimum(np.searchsorted(level["hashes"], distinct[first:last]), len(level["hashes"]) - 1)
                known = level["hashes"][at] == distinct[first:last]
                ids[first:last][known] = at[known] + self.first_id[shard]
                counts[first:last][known] = level["counts"][at[known]]
        return ids[back], counts[back]

    def probabilities(self, hashes: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Training count, base probability and model probability of each token after the two before it."""
        ids, counts = self.look_up(hashes)
        base = (counts + 0.1) / (self.n_tokens + 0.1 * (self.n_words + 1))
        out, node = base.copy(), np.full(len(ids), -1)
        follows = np.zeros(len(ids), bool)
        follows[1:] = (text_of[1:] == text_of[:-1]) & (ids[:-1] >= 0)
        at = np.flatnonzero(follows)
        shard = np.searchsorted(self.first_id, ids[at - 1], "right") - 1
        order = np.argsort(shard, kind="stable")
        for own in np.split(at[order], np.flatnonzero(np.diff(shard[order])) + 1) if len(at) else ():
            k = int(np.searchsorted(self.first_id, ids[own[0] - 1], "right")) - 1
            level = map_level(self.continuations[k])
            found, p, rest = _continue(level, "2", ids[own - 1] - self.first_id[k], ids[own])
            node[own] = found
            out[own] = p + rest * base[own]
        # The pair before a token lies in the shard of the pair's first word.
        follows[2:] &= (text_of[2:] == text_of[:-2]) & (node[1:-1] >= 0)
        at = np.flatnonzero(follows[2:]) + 2
        shard = np.searchsorted(self.first_id, ids[at - 2], "right") - 1
        order = np.argsort(shard, kind="stable")
        for own in np.split(at[order], np.flatnonzero(np.diff(shard[order])) + 1) if len(at) else ():
            k = int(np.searchsorted(self.first_id, ids[own[0] - 2], "right")) - 1
            _, p, rest = _continue(map_level(self.continuations[k]), "3", node[own - 1], ids[own])
            out[own] = p + rest * out[own]
        return counts, base, out


def _shard_starts(shards: int) -> np.ndarray:
    return np.arange(shards, dtype=np.uint64) << np.uint64(64 - (shards - 1).bit_length()) if shards > 1 else np.zeros(1, np.uint64)


def _continue(level: dict[str, np.ndarray], depth: str, parent: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Node of ``word`` below ``parent`` (-1: none), its discounted probability, and the share left to shorter contexts."""
    pointers, ids = _pointers(level, f"pointers{depth}"), level[f"ids{depth}"]
    low, end = elias_fano_get(pointers, parent), elias_fano_get(pointers, parent + 1)
    high = end.copy()
    while (open_ := low < high).any():  # the first child that is not below the word
        middle = (low + high) >> 1
        below = open_ & (ids[np.minimum(middle, len(ids) - 1)] < word)
        low, high = np.where(below, middle + 1, low), np.where(open_ & ~below, middle, high)
    at = np.minimum(low, max(len(ids) - 1, 0))
    found = (low < end) & (ids[at] == word) if len(ids) else np.zeros(len(word), bool)
    p = np.where(found, _PROBABILITY[level[f"chances{depth}"][at]], 0.0) if len(ids) else np.zeros(len(word))
    return np.where(found, low, -1), p, _PROBABILITY[level[f"rest{depth}"][parent]]


def _level(parents: np.ndarray, ids: np.ndarray, counts: np.ndarray, totals: np.ndarray, depth: str) -> dict[str, np.ndarray]:
    chances = quantised((counts - DISCOUNT) / totals[parents])
    rest = 1 - np.bincount(parents, _PROBABILITY[chances], minlength=len(totals))
    pointers = elias_fano(np.searchsorted(parents, np.arange(len(totals) + 1)))
    return {f"ids{depth}": ids.astype(np.uint32), f"chances{depth}": chances, f"rest{depth}": quantised(rest)} | {
        f"pointers{depth}_{k}": v for k, v in pointers.items()}


def fit_ngram_model(docs: DataFrame, text: str = "text", min_count: int = 1) -> NgramModel:
    """Count all words, pairs and triples of words of all texts, and write the trie to the shared folder.

    Every word is kept, and by default every pair and triple; those seen fewer
    than ``min_count`` times leave their chance to shorter contexts. There are about as many shards as
    shuffle partitions; only their file names and sizes reach the driver.
    """
    spark = docs.sparkSession
    shards = 1 << min(16, (int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length())
    folder = new_folder(spark, "ngram-model")
    starts = _shard_starts(shards)

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        held, size, n = [], 0, 0
        for batch in batches:
            for hashes, text_of, texts in tokens(batch.column(0)):
                held.append((hashes, text_of + n))
                size, n = size + len(hashes), n + texts
                if size >= CHUNK:
                    yield tuple(map(np.concatenate, zip(*held)))
                    held, size = [], 0
        if held:
            yield tuple(map(np.concatenate, zip(*held)))

    def rows(edges: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        """A row for each shard that has anything between its edges; of the first column, which is sorted, the steps."""
        used = [k for k in range(shards) if edges[k + 1] > edges[k]]
        parts = [[c[edges[k]:edges[k + 1]] for k in used] for c in columns]
        parts[0] = [np.concatenate((part[:1], part[1:] - part[:-1])) for part in parts[0]]
        packed = [pa.array([_packed(part) for part in own], pa.binary()) for own in parts]
        packed += [pa.nulls(len(used), pa.binary())] * (3 - len(packed))
        return pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), *packed], ["shard", "a", "b", "c"])

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, _ in chunks(batches):
            distinct, counts = np.unique(hashes, return_counts=True)
            yield rows(np.append(np.searchsorted(distinct, starts), len(distinct)), distinct, counts)

    def write_words(key: tuple, table: pa.Table) -> pa.Table:
        hashes, counts = _sums(np.concatenate([np.cumsum(x) for x in _unpacked(table["a"], np.uint64)]), np.concatenate(_unpacked(table["b"], np.int64)))
        path = write_level(folder, {"hashes": hashes, "counts": counts})
        return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "path": [path],
                         "n_words": [len(hashes)], "n_tokens": [int(counts.sum())]})

    texts = docs.select(text)
    found = {row["shard"]: row for row in texts.mapInArrow(count_words, "shard int, a binary, b binary, c binary")
             .groupBy("shard").applyInArrow(write_words, "shard int, path string, n_words long, n_tokens long").collect()}
    sizes = [found[k]["n_words"] if k in found else 0 for k in range(shards)]
    model = NgramModel([found[k]["path"] if k in found else "" for k in range(shards)], np.concatenate(([0], np.cumsum(sizes))),
                       sum(row["n_tokens"] for row in found.values()), [None] * shards)
    n_words, first_id = model.n_words, model.first_id

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, text_of in chunks(batches):
            ids, _ = model.look_up(hashes)
            two = np.flatnonzero(text_of[1:] == text_of[:-1])
            pairs, pair_of, counts = np.unique(ids[two] * n_words + ids[two + 1], return_inverse=True, return_counts=True)
            yield rows(np.searchsorted(pairs, first_id * n_words), pairs, counts.astype(np.int32))
            place = np.full(len(ids), -1)
            place[two] = pair_of
            three = np.flatnonzero(text_of[2:] == text_of[:-2])
            triples, counts = np.unique(place[three] * n_words + ids[three + 2], return_counts=True)
            first = pairs[triples // n_words]
            yield rows(np.searchsorted(first, first_id * n_words), first, (triples % n_words).astype(np.uint32), counts.astype(np.int32))

    def write_continuations(key: tuple, table: pa.Table) -> pa.Table:
        shard = key[0].as_py()
        totals = np.asarray(map_level(model.words[shard])["counts"])
        is_pair = pa.compute.is_null(table["c"])
        own, other = table.filter(is_pair), table.filter(pa.compute.invert(is_pair))
        pairs, counts = _sums(np.concatenate([np.cumsum(x) for x in _unpacked(own["a"], np.int64)]), np.concatenate(_unpacked(own["b"], np.int32)).astype(np.int64))
        kept = np.flatnonzero(counts >= min_count)
        levels = _level(pairs[kept] // n_words - first_id[shard], pairs[kept] % n_words, counts[kept], totals, "2")
        empty = [np.zeros(0, np.int64)]
        first = np.concatenate(empty + [np.cumsum(x) for x in _unpacked(other["a"], np.int64)])
        last = np.concatenate(empty + _unpacked(other["b"], np.uint32)).astype(np.int64)
        triples, n = _sums(np.searchsorted(pairs, first) * n_words + last, np.concatenate(empty + _unpacked(other["c"], np.int32)).astype(np.int64))
        triples, n = triples[n >= min_count], n[n >= min_count]
        levels |= _level(np.searchsorted(kept, triples // n_words), triples % n_words, n, counts[kept], "3")
        return pa.table({"shard": pa.array([shard], pa.int32()), "path": [write_level(folder, levels)]})

    for row in texts.mapInArrow(count_ngrams, "shard int, a binary, b binary, c binary") \
            .groupBy("shard").applyInArrow(write_continuations, "shard int, path string").collect():
        model.continuations[row["shard"]] = row["path"]
    return model


def score_texts(docs: DataFrame, model: NgramModel, text: str = "text", into: str = "lm") -> DataFrame:
    """Add a struct: ``n_tokens``, ``n_known``, ``base_score`` of single words, and ``score``, both base-10 logarithms.

    Null counts as an empty text, which is one end token.
    """
    names = ["n_tokens", "n_known", "base_score", "score"]

    def score(texts: pa.Array) -> pa.Array:
        columns: list[list[np.ndarray]] = [[np.zeros(0)] for _ in names]
        for hashes, text_of, n in tokens(texts):
            counts, base, p = model.probabilities(hashes, text_of)
            for column, values in zip(columns, (None, counts > 0, np.log10(base), np.log10(p))):
                column.append(np.bincount(text_of, values, minlength=n))
        arrays = [pa.array(np.concatenate(c)) for c in columns]
        return pa.StructArray.from_arrays([a.cast(pa.int64()) for a in arrays[:2]] + arrays[2:], names)

    kind = "n_tokens long, n_known long, base_score double, score double"
    return docs.withColumn(into, F.arrow_udf(score, kind).asNondeterministic()(F.col(text)))
