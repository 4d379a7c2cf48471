"""Byte-level BPE: text to token ids and back.

Each pre-token is a doubly linked list of symbols. A heap holds the merge rank
of every neighbouring pair; the lowest rank (leftmost on ties) is merged first,
and entries whose pair has changed since are skipped when they come up. A
decoded text is its vocabulary strings put together.

The tokenizer file is the JSON format of byte-level BPE vocabularies: its
vocabulary, merges and added tokens are used, and its special tokens are
recognised inside texts. It is read on the driver and broadcast; its size is
that of the vocabulary, whatever the corpus holds.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dukaflow.llm.tables import corpus_table

#: The split of byte-level BPE vocabularies into contractions, words, numbers, other signs and blanks.
SPLIT = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: Encoded pre-tokens that a task keeps; beyond it, those not met again since the last time are forgotten.
REMEMBERED = 300_000
TOKENIZER_FILE = "byte_bpe_50k.json"


def byte_characters() -> list[str]:
    """The printable character that stands for each byte value in the vocabulary."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = (chr(256 + n) for n in range(256))
    return [chr(b) if b in shown else next(hidden) for b in range(256)]


class ByteBpe(dict):
    """A tokenizer; as a mapping, the packed 32-bit ids of each pre-token seen so far."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab = spec["model"]["vocab"]
        characters = byte_characters()
        to_byte = {c: b for b, c in enumerate(characters)}
        self.byte_ids = [vocab[c] for c in characters]
        self.older: dict[str, bytes] = {}
        self.ranks: dict[int, int] = {}
        self.merged: list[int] = []
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.ranks.setdefault(vocab[left] << 32 | vocab[right], rank)
            self.merged.append(vocab[left + right])
        self.added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.strings = {i: bytes(map(to_byte.__getitem__, s)) for s, i in vocab.items() if s not in self.added}
        self.strings |= {i: s.encode() for s, i in self.added.items()}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_pattern = regex.compile(f"({'|'.join(map(regex.escape, longest_first))})") if self.added else None

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(piece)
        if ids is None:
            ids = array("i", self.merge([self.byte_ids[b] for b in piece.encode()])).tobytes()
        self[piece] = ids
        return ids

    def merge(self, symbols: list[int | None]) -> list[int]:
        """The symbols after every merge that applies, lowest rank first."""
        end, rank_of, merged = len(symbols), self.ranks.get, self.merged
        if end < 2:
            return symbols
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        # an entry is the rank of a pair with the place of its left symbol in the low 32 bits
        heap = [
            rank << 32 | i
            for i, (a, b) in enumerate(pairwise(symbols))
            if (rank := rank_of(a << 32 | b)) is not None
        ]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            rank, i = entry >> 32, entry & 0xFFFFFFFF
            symbol, right = symbols[i], after[i]
            if symbol is None or right == end or rank_of(symbol << 32 | symbols[right]) != rank:
                continue  # stale: one of the two has been merged since
            symbol = symbols[i] = merged[rank]
            symbols[right] = None
            after[i] = beyond = after[right]
            if beyond < end:
                before[beyond] = i
                if (rank := rank_of(symbol << 32 | symbols[beyond])) is not None:
                    heappush(heap, rank << 32 | i)
            left = before[i]
            if left >= 0 and (rank := rank_of(symbols[left] << 32 | symbol)) is not None:
                heappush(heap, rank << 32 | left)
        return [s for s in symbols if s is not None]

    def encode(self, text: str) -> bytes:
        """The token ids of ``text`` as packed 32-bit integers."""
        if not any(content in text for content in self.added):
            return b"".join(map(self.__getitem__, SPLIT.findall(text)))
        return b"".join(
            array("i", [self.added[part]]).tobytes()
            if part in self.added
            else b"".join(map(self.__getitem__, SPLIT.findall(part)))
            for part in self.added_pattern.split(text)
        )

    def decode(self, ids: list[int]) -> str:
        """The vocabulary strings of ``ids`` put together; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")


def with_token_ids(docs: DataFrame, tokenizer_path: str, text: str = "text", to: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of column ``text`` in the array column ``to``.

    A null text counts as empty and has no tokens. Rows are encoded one by
    one, so repeated rows, other columns and an empty table pass through.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = ByteBpe(spec.value)  # goes with its task, as idle workers would hold it while others need the memory
        for batch in batches:
            packed = [bpe.encode(t.as_py() or "") for t in batch]
            ends = np.cumsum([0, *map(len, packed)], dtype="int64") // 4
            yield pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), "int32"))
            )

    return docs.withColumn(to, encode(F.col(text)))


def with_decoded_text(docs: DataFrame, tokenizer_path: str, ids: str = "token_ids", to: str = "decoded") -> DataFrame:
    """``docs`` with the text of the token ids in column ``ids``; null ids give an empty text."""
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = ByteBpe(spec.value)
        for batch in batches:
            tokens, ends = batch.values.to_numpy(), batch.offsets.to_numpy().tolist()
            yield pa.array([bpe.decode(tokens[a:b].tolist()) for a, b in pairwise(ends)], pa.string())

    return docs.withColumn(to, decode(F.col(ids)))


def token_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Per document its number of tokens and digests of its ids and of the text decoded from them.

    ``ids_sha256`` covers the decimal ids joined by commas, ``decoded_sha256``
    the decoded text in UTF-8.
    """
    encoded = with_token_ids(docs.select("doc_id", "text"), tokenizer_path).select("doc_id", "token_ids")
    return with_decoded_text(encoded, tokenizer_path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )


def encoded_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """:func:`token_digests` of the whole ``documents`` table.

    ``tokenizer_dir`` holds the vocabulary files and defaults to the
    environment variable ``TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return token_digests(corpus_table(spark, folder, "documents"), path)
