"""Words of many texts at once, as NumPy arrays over the UTF-8 bytes of an Arrow column."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Words end at ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
NOT_SPACE = ~np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
# Words are runs of digits, lower-case letters and non-ASCII characters.
ALPHANUMERIC = np.array([b >= 128 or chr(b).isdigit() or "a" <= chr(b) <= "z" for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

_SPAN = 1 << 16
_BASE = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(_SPAN + 1, _BASE), dtype=np.uint64)
_INVERSES = np.cumprod(np.full(_SPAN + 1, np.uint64(pow(int(_BASE), -1, 1 << 64))), dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def utf8_runs(texts: pa.Array, limit: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bytes of consecutive texts and the offsets between them, about ``limit`` bytes at a time.

    A longer text makes a run of its own, null texts count as empty, and every
    text belongs to exactly one run, in order.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def find_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end byte and text number of every word; ``inside`` tells which bytes words hold."""
    word = inside[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = word[edges]
    last[edges - 1] = word[edges - 1]
    start = np.flatnonzero(first)
    return start, np.flatnonzero(last) + 1, np.searchsorted(offsets, start, "right") - 1


def hash_words(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes, from running sums of byte x power."""
    out = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        upto = int(np.searchsorted(end, start[at] + _SPAN, "right"))
        if upto == at:  # one word longer than the span
            out[at] = xxhash.xxh64_intdigest(data[start[at]:end[at]].tobytes())
            at += 1
            continue
        low = start[at]
        part = data[low:end[upto - 1]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * _POWERS[:len(part)], out=sums[1:])
        out[at:upto] = (sums[end[at:upto] - low] - sums[start[at:upto] - low]) * _INVERSES[start[at:upto] - low]
        at = upto
    return mix(out)


def hash_windows(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` consecutive words."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = words[:n].copy()
    for k in range(1, width):
        out *= _BASE
        out += words[k:k + n]
    return mix(out)


def character_ngrams(text: str, sizes: tuple[int, ...], bits: int, block: int = 1 << 16) -> Iterator[np.ndarray]:
    """Buckets, below ``2 ** bits``, of all character n-grams of the lower-cased text, in parts of bounded size."""
    overlap = max(sizes) - 1
    for at in range(0, len(text), block):
        part = text[at:at + block + overlap].lower().encode("utf-32-le", "surrogatepass")
        codes = np.frombuffer(part, "<u4").astype(np.uint64)
        more = at + block < len(text)
        found = [hash_windows(codes, n)[:block if more else None] for n in sizes]
        yield (np.concatenate(found) >> np.uint64(64 - bits)).astype(np.int64)
