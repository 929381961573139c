"""Byte-level BPE encoding and decoding with the tokenizers library."""

from __future__ import annotations

import base64
from array import array
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.models import BPE

from songlens.llm.tables import with_column_in_parts

# White space as Unicode defines it; the regex module's own \s also takes four control characters.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPLIT = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself, or the next one from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class ByteBpe:
    """Encodes texts piece by piece and decodes ids back to bytes."""

    def __init__(self, ranks: dict[bytes, int], cache: int = 100_000):
        self.ranks = ranks
        self.characters = dict(enumerate(byte_characters()))
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.sizes = np.zeros(max(self.tokens, default=0) + 1, np.int32)
        self.sizes[list(self.tokens)] = list(map(len, self.tokens.values()))
        self.pieces = lru_cache(cache)(self._piece)

    @cached_property
    def model(self) -> BPE:
        """The library's model over byte characters; only encoding needs it."""
        return BPE({self._mapped(token): rank for token, rank in self.ranks.items()}, self._merges(self.ranks))

    def _mapped(self, data: bytes) -> str:
        return data.decode("latin-1").translate(self.characters)

    def _merges(self, ranks: dict[bytes, int]) -> list[tuple[str, str]]:
        """The two parts that make each token, found by merging its bytes with lower ranks only."""
        merges = []
        for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
            parts = [token[i:i + 1] for i in range(len(token))]
            while len(parts) > 2:
                best = min(range(len(parts) - 1), key=lambda i: ranks.get(parts[i] + parts[i + 1], rank))
                parts[best:best + 2] = [parts[best] + parts[best + 1]]
            if len(parts) == 2:
                merges.append((self._mapped(parts[0]), self._mapped(parts[1])))
        return merges

    def _piece(self, piece: str) -> bytes:
        """The token ids of one piece, as packed 32-bit integers."""
        plain = piece.isascii() and piece.isprintable()
        mapped = piece.replace(" ", self.characters[32]) if plain else self._mapped(piece.encode())
        return array("i", [token.id for token in self.model.tokenize(mapped)]).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The token ids of a text; ``sizes`` has the bytes that each id covers."""
        short, long = self.pieces, self._piece
        return np.frombuffer(b"".join([short(p) if len(p) < 64 else long(p) for p in SPLIT.findall(text)]), np.int32)

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of the tokens; a character split between tokens is whole again."""
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(2)
def tokenizer(ranks: bytes) -> ByteBpe:
    """The tokenizer of a rank file's content: base64 token and rank on each line."""
    return ByteBpe({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token})


def encode_texts(docs: DataFrame, ranks: bytes, text: str = "text", into: str = "tokens") -> DataFrame:
    """Add a struct: token ``ids``, the byte offset at which each token ``ends`` in the UTF-8 text, and ``round_trip``.

    ``round_trip`` tells whether the ids decode to the same bytes again.
    A null or empty text has no tokens. Texts that look like special tokens are
    ordinary text. Lone pieces of any length are encoded whole.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(texts: pa.Array) -> pa.Array:
        bpe = tokenizer(shared.value)
        values = [value.as_py() or "" for value in texts]
        ids = [bpe.encode(value) for value in values]
        same = [bpe.decode(own.tolist()) == value.encode() for own, value in zip(ids, values)]
        ends = [np.cumsum(bpe.sizes[own], dtype=np.int64) for own in ids]
        return pa.StructArray.from_arrays([pa.array(ids, pa.list_(pa.int32())), pa.array(ends, pa.list_(pa.int64())), pa.array(same, pa.bool_())],
                                          ["ids", "ends", "round_trip"])

    return with_column_in_parts(docs, text, into, "ids array<int>, ends array<long>, round_trip boolean", encode)


def decode_ids(docs: DataFrame, ranks: bytes, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the bytes of the token ids (empty where there are none)."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def decode(rows: pa.Array) -> pa.Array:
        bpe = tokenizer(shared.value)
        ids = rows.flatten().to_numpy(zero_copy_only=False)
        edges = np.cumsum(np.append(0, pa.compute.fill_null(pa.compute.list_value_length(rows), 0))).tolist()
        return pa.array([bpe.decode(ids[a:b].tolist()) for a, b in zip(edges[:-1], edges[1:])], pa.binary())

    return with_column_in_parts(docs, ids, into, "binary", decode)


def count_tokens(docs: DataFrame, ranks: bytes, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each text, 0 for null."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def count(texts: pa.Array) -> pa.Array:
        bpe = tokenizer(shared.value)
        return pa.array([len(bpe.encode(value.as_py() or "")) for value in texts], pa.int64())

    return docs.withColumn(into, F.arrow_udf(count, "long").asNondeterministic()(F.col(text)))
