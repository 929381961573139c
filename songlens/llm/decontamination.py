"""Find benchmark passages in documents and cut them out."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlens.llm.text_arrays import ALPHANUMERIC, LOWER, find_words, hash_windows, hash_words, utf8_runs

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_UPPER_TO_LOWER = bytes(LOWER)
_FILTER_BITS = 22


class BenchmarkWindows:
    """The windows of all benchmark items: their hashes by width, and the items of each exact window."""

    def __init__(self, items: list[tuple[str, str | None]], width: int = 10):
        self.items: dict[bytes, list[str]] = defaultdict(list)
        hashes = defaultdict(set)
        for item, text in items:
            words = WORD.findall((text or "").encode().translate(_UPPER_TO_LOWER))
            size = min(width, len(words))
            for window in {b" ".join(words[i:i + size]) for i in range(len(words) - size + 1)} if size else ():
                self.items[window].append(item)
                hashes[size].add(self._hash(window, size))
        self.hashes = {size: np.sort(np.fromiter(found, np.uint64)) for size, found in hashes.items()}
        self.filters = {size: self._filter(found) for size, found in self.hashes.items()}

    @staticmethod
    def _hash(window: bytes, size: int) -> int:
        data = np.frombuffer(window, np.uint8)
        start, end, _ = find_words(data, np.array([0, len(data)]), ALPHANUMERIC)
        return int(hash_windows(hash_words(data, start, end), size)[0])

    @staticmethod
    def _filter(hashes: np.ndarray) -> np.ndarray:
        marked = np.zeros(1 << _FILTER_BITS, bool)
        marked[hashes >> np.uint64(64 - _FILTER_BITS)] = True
        return marked

    def search(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, dict[int, set[str]]]:
        """Which words lie in an occurrence of a window, and the items found in each text."""
        edges, found = np.zeros(len(start) + 1, np.int64), defaultdict(set)
        words = hash_words(data, start, end)
        for size, hashes in self.hashes.items():
            windows = hash_windows(words, size)
            near = np.flatnonzero(self.filters[size][windows >> np.uint64(64 - _FILTER_BITS)])
            near = near[text[near] == text[near + size - 1]]
            near = near[np.isin(windows[near], hashes)]
            for i in near.tolist():
                window = b" ".join([data[a:b].tobytes() for a, b in zip(start[i:i + size], end[i:i + size])])
                if window in self.items:
                    found[int(text[i])].update(self.items[window])
                    edges[i] += 1
                    edges[i + size] -= 1
        return np.cumsum(edges[:-1]) > 0, found


def _without(data: np.ndarray, start: np.ndarray, end: np.ndarray, hit: np.ndarray) -> str:
    """The text without its runs of hit words and what stands between them."""
    kept, at = [], 0
    steps = np.flatnonzero(np.diff(np.concatenate(([0], hit.astype(np.int8), [0]))))
    for first, last in zip(steps[::2], steps[1::2]):
        kept.append(data[at:start[first]].tobytes())
        at = end[last - 1]
    return b"".join([*kept, data[at:].tobytes()]).decode()


def benchmark_windows(benchmark: DataFrame, item: str = "item_id", text: str = "text", width: int = 10,
                      max_chars: int = 100_000_000) -> BenchmarkWindows:
    """Collect the windows of a benchmark, after checking that its texts fit the broadcast bound."""
    chars = benchmark.agg(F.sum(F.length(text))).first()[0] or 0
    if chars > max_chars:
        raise ValueError(f"the benchmark has {chars} characters; the windows of at most {max_chars} are broadcast. Search for it in parts.")
    rows = benchmark.select(F.col(item).cast("string"), text).distinct().collect()
    return BenchmarkWindows([tuple(row) for row in rows if row[0] is not None], width)


def find_benchmark_passages(docs: DataFrame, windows: BenchmarkWindows, text: str = "text",
                            into: str = "benchmark_hits") -> DataFrame:
    """Add a struct: ``n_words``, ``n_hit`` words in benchmark windows, ``items`` found, ``clean_text``.

    Texts are compared by lower-case words of letters, digits and non-ASCII
    characters. A window is ``width`` consecutive words of an item, or the whole
    of a shorter item. Hash matches are confirmed by the words themselves.
    ``clean_text`` is the text without its hit passages, or null where nothing
    was hit. A null or empty text has no words; items without an id or without
    words are never found. Repeated documents are searched one by one.
    """
    kind = "n_words long, n_hit long, items array<string>, clean_text string"

    def search(texts: pa.Array) -> pa.Array:
        n_words, n_hit, items, clean = [], [], [], []
        for data, offsets in utf8_runs(texts):
            n = len(offsets) - 1
            lower = LOWER[data]
            start, end, text_of = find_words(lower, offsets, ALPHANUMERIC)
            hit, found = windows.search(lower, start, end, text_of)
            n_words += np.bincount(text_of, minlength=n).tolist()
            n_hit += np.bincount(text_of[hit], minlength=n).tolist()
            for i in range(n):
                items.append(sorted(found.get(i, ())))
                if i in found:
                    own = slice(*np.searchsorted(text_of, [i, i + 1]))
                    clean.append(_without(data[offsets[i]:offsets[i + 1]], start[own] - offsets[i], end[own] - offsets[i], hit[own]))
                else:
                    clean.append(None)
        return pa.StructArray.from_arrays(
            [pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(items, pa.list_(pa.string())), pa.array(clean, pa.string())],
            ["n_words", "n_hit", "items", "clean_text"])

    return docs.withColumn(into, F.arrow_udf(search, kind).asNondeterministic()(F.col(text)))


def remove_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Documents without benchmark passages, in the columns of ``docs``.

    A document of which no word is left is dropped; one without hits stays as it is.
    """
    hits = "_benchmark_hits"
    found = find_benchmark_passages(docs, benchmark_windows(benchmark), text, hits)
    found = found.where((F.col(f"{hits}.n_hit") == 0) | (F.col(f"{hits}.n_hit") < F.col(f"{hits}.n_words")))
    return found.withColumn(text, F.coalesce(f"{hits}.clean_text", text)).drop(hits)
