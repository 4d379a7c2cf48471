"""Near-duplicate documents by weighted MinHash over TF-IDF shingles.

A document is the set of its five-word shingles. A shingle weighs its count
times the mean inverse document frequency of its words. Improved consistent
weighted sampling draws shingles so that two documents draw the same one as
often as their weighted Jaccard similarity says; draws are banded, and
documents that share a band are compared exactly.

Equal texts become one node first. The nodes of a band's bucket are compared in
blocks, each block's shingles sorted once, so that one search gives a text's
similarity to all texts of a block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dukaflow.llm.buckets import Compare, bucket_links
from dukaflow.llm.components import connected_components
from dukaflow.llm.tables import corpus_table, likely_among
from dukaflow.sources.snapshots import stage

SHINGLE, SIMILARITY = 5, 0.8
#: Of the pairs that are just similar enough, one in 570 shares no band and is missed.
BANDS, ROWS = 16, 5
#: A word in fewer than one in so many documents weighs as if it were in one in so many. That bounds the table of
#: word weights by this number times the words of an average document.
RAREST = 1_000
#: Rows of shared random numbers; a shingle picks its row by its hash.
POOL = 1 << 12
#: Shingles sampled at once.
CHUNK = 2_048

MIX = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def _marks() -> np.ndarray:
    """A number per code point: 0 for what parts words, a mixed one for letters, digits and the underscore."""
    codes = np.arange(0x110000, dtype="uint64")
    mixed = (codes + np.uint64(1)) * MIX
    mixed ^= mixed >> np.uint64(32)
    return mixed * MIX * np.fromiter((chr(c).isalnum() or c == 95 for c in range(0x110000)), "uint64", 0x110000)


PLACES = np.random.default_rng(5).integers(1, 1 << 63, 1 << 10, "uint64")


def words_of(text: str | None) -> np.ndarray:
    """The words of ``text`` in lower case as 64-bit hashes, in order."""
    marks = _marks()[np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "uint32")]
    inside = marks != 0
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    if not len(edges):
        return np.empty(0, "uint64")
    lengths = edges[1::2] - edges[::2]
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    hashed = np.add.reduceat(marks[inside] * PLACES[place & len(PLACES) - 1], first)
    return (hashed ^ hashed >> np.uint64(32)) * MIX


def word_weights(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The words that are not rare, sorted, and for each 1 + ln(documents / documents with the word)."""
    total = docs.count()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [np.unique(words_of(text.as_py())) for text in batch.column("text")]
            word, n = np.unique(np.concatenate([np.empty(0, "uint64"), *words]), return_counts=True)
            yield pa.record_batch({"word": word.view("int64"), "n": n})

    common = (
        docs.select("text")
        .mapInArrow(count, "word long, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") > total / RAREST)
        .toPandas()
    )
    words, n = common["word"].to_numpy("int64").view("uint64"), common["n"].to_numpy("float64")
    order = words.argsort()
    return words[order], 1 + np.log(total / n[order])


#: Distinct shingles by hash, and their weights.
Shingles = tuple[np.ndarray, np.ndarray]


class Sampler:
    """Shingles and weighted samples of texts, given as :func:`words_of`."""

    def __init__(self, weights: tuple[np.ndarray, np.ndarray]):
        # a last word that none can follow, so that a search always ends on an entry
        self.common = np.append(weights[0], np.uint64(2**64 - 1))
        self.weights, self.rare = np.append(weights[1], 1 + np.log(RAREST)), 1 + np.log(RAREST)
        random = np.random.default_rng(7)
        shape = (POOL, BANDS * ROWS)
        self.rate = random.gamma(2.0, 1.0, shape).astype("float32")
        self.per_rate = 1 / self.rate
        self.shift = random.random(shape, "float32")
        self.level = np.log(random.gamma(2.0, 1.0, shape)).astype("float32") - self.rate * (1 - self.shift)

    def shingles(self, words: np.ndarray) -> Shingles:
        """The distinct shingles of ``words`` by hash, and their weights. Fewer than five words are one shingle."""
        n = len(words)
        if not n:
            return np.empty(0, "uint64"), np.empty(0)
        at = np.searchsorted(self.common, words)
        weights = np.where(self.common[at] == words, self.weights[at], self.rare)
        width = min(SHINGLE, n)
        found, mean = np.zeros(n - width + 1, "uint64"), np.zeros(n - width + 1)
        for i in range(width):
            found = found * MIX + words[i : n - width + 1 + i]
            found ^= found >> np.uint64(29)
            mean += weights[i : n - width + 1 + i]
        found, first, count = np.unique(found, return_index=True, return_counts=True)
        return found, mean[first] / width * count

    def bands(self, words: np.ndarray) -> np.ndarray:
        """One hash per band of the samples drawn from ``words``; none without words."""
        shingles, weights = self.shingles(words)
        if not len(shingles):
            return np.empty(0, "int64")
        best = np.full(BANDS * ROWS, np.inf, "float32")
        drawn = np.zeros(BANDS * ROWS, "uint64")
        logs, columns = np.log(weights).astype("float32")[:, None], np.arange(BANDS * ROWS)
        for at in range(0, len(shingles), CHUNK):
            part = shingles[at : at + CHUNK]
            row = (part * MIX >> np.uint64(52)).astype("int64")
            step = self.per_rate.take(row, axis=0)
            step *= logs[at : at + CHUNK]
            step += self.shift.take(row, axis=0)
            np.floor(step, out=step)
            value = self.rate.take(row, axis=0)
            value *= step
            np.subtract(self.level.take(row, axis=0), value, out=value)
            lowest = value.argmin(axis=0)
            better = value[lowest, columns] < best
            best = np.where(better, value[lowest, columns], best)
            mark = part[lowest] + step[lowest, columns].astype("int64").astype("uint64") * MIX
            drawn = np.where(better, mark, drawn)
        key = np.arange(BANDS, dtype="uint64")
        for i in range(ROWS):
            key = (key ^ drawn[i::ROWS]) * MIX
            key ^= key >> np.uint64(31)
        return key.view("int64")


def similarities(left: list[Shingles], right: list[Shingles]) -> Iterator[np.ndarray]:
    """For each text of ``right``, its weighted Jaccard similarity to every text of ``left``."""
    shingles = np.concatenate([found for found, _ in left])
    order = shingles.argsort(kind="stable")
    shingles, weights = shingles[order], np.concatenate([w for _, w in left])[order]
    owners = np.repeat(np.arange(len(left)), [len(found) for found, _ in left])[order]
    totals = np.array([w.sum() for _, w in left])
    for found, own in right:
        start = np.searchsorted(shingles, found)
        n = np.searchsorted(shingles, found, "right") - start
        at = np.arange(n.sum()) + np.repeat(start - np.cumsum(n) + n, n)
        shared = np.bincount(owners[at], np.minimum(weights[at], np.repeat(own, n)), len(left))
        yield shared / (totals + own.sum() - shared)


def _signatures(docs: DataFrame, weights) -> DataFrame:
    """``id, doc_id, digest, bands`` per row; the digest is that of the words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler(weights.value)
        for batch in batches:
            digests, bands = [], []
            for text in batch.column("text"):
                words = words_of(text.as_py())
                digests.append(hashlib.md5(words.tobytes()).digest())
                bands.append(sampler.bands(words))
            yield pa.record_batch(
                {
                    "id": batch.column("id"),
                    "doc_id": batch.column("doc_id"),
                    "digest": pa.array(digests, pa.binary()),
                    "bands": pa.array(bands, pa.list_(pa.int64())),
                }
            )

    return docs.select("id", "doc_id", "text").mapInArrow(sign, "id long, doc_id long, digest binary, bands array<long>")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id, class_id, copies``: the class of near duplicates of each row of ``docs``.

    Documents are in one class if a chain of pairs with a weighted Jaccard
    similarity of 0.8 or more joins them; the class is named by its smallest
    id and ``copies`` counts the rows whose words equal the document's. Texts
    of fewer than five words are compared as a whole, and texts without words
    (null and empty ones) are equal. Rows that share an id are one document; a
    row without an id is classed under a negative number made from its text.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.coalesce("doc_id", -F.shiftrightunsigned(F.xxhash64("text"), 1) - 1).alias("id"),
        F.col("doc_id").cast("long"),
        "text",
    )
    weights = spark.sparkContext.broadcast(word_weights(texts))
    signed = stage(spark, _signatures(texts, weights), "near-signatures")
    nodes = signed.groupBy("digest").agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    banded = signed.join(nodes, "digest").filter("id = node").select("node", F.explode("bands").alias("bucket")).distinct()
    shared = banded.groupBy("bucket").agg(F.min("node").alias("a"), F.max("node").alias("b")).filter("a < b")
    members = stage(spark, banded.join(shared.select("bucket"), "bucket"), "near-members")
    wanted = members.select(F.col("node").alias("id")).distinct()
    items = (
        likely_among(texts, wanted, "id")
        .join(wanted, "id")  # a semi-join would be moved before the filter, and every text would be shuffled
        .groupBy(F.col("id").alias("node"))
        .agg(F.min("text").alias("item"))
        .withColumn("size", F.length("item") / 5)
    )

    def comparison() -> Compare:
        sampler = Sampler(weights.value)

        def compare(left: list[str], right: list[str]) -> Iterator[np.ndarray]:
            own = [sampler.shingles(words_of(text)) for text in left]
            return similarities(own, own if right is left else [sampler.shingles(words_of(text)) for text in right])

        return compare

    classes = connected_components(stage(spark, bucket_links(members, items, comparison, SIMILARITY), "near-links"))
    named = nodes.join(classes, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("class_id"), "copies"
    )
    return signed.select("doc_id", "digest").join(named, "digest").select("doc_id", "class_id", "copies")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class of near duplicates: the one with the smallest id.

    Repeated rows are reduced to one. Rows without an id stay, as no class can name them.
    """
    surplus = near_duplicate_classes(docs).filter("doc_id <> class_id").select("doc_id").distinct()
    return docs.join(surplus, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])


def classed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of the whole ``documents`` table."""
    return near_duplicate_classes(corpus_table(spark, folder, "documents"))
