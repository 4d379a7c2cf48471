"""Document fingerprints whose likeness follows the edit distance of the texts.

A random walk reads a text and, at every step, stays on a character or goes on
to the next, as shared random bits for that step and character say. Texts that
differ by an edit are soon read in step again, so edit distance becomes Hamming
distance between the characters seen. With many edits, though, two walks drift
apart for good. So the walk starts anew at cut points, which the text itself
chooses: places where the characters before them have a certain hash.

The hashes of the cut points also put the stretches between them on a ring. Each
sample of a fingerprint has a fixed place there, reads the stretch that follows,
and notes what the walk has come to after a fixed number of steps. An edit
therefore changes only the samples of its own stretch, however long the text,
and likeness follows the share of a text that was edited. Bands of the samples
find near documents, which are then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dukaflow.llm.buckets import Compare, bucket_links
from dukaflow.llm.components import connected_components
from dukaflow.sources.snapshots import stage

#: Samples of a fingerprint, each four bits: 0 beyond the end of a text, else a hash of three characters.
SAMPLES = 128
#: Characters before a cut point that choose it, and the share of places that are cut: one in so many.
CONTEXT, CUT = 16, 4
#: Characters that share their random bits, and the longest walk.
KINDS, STEPS = 128, 32
#: Samples per band and likeness of near documents: of pairs just as alike, one in 500 agrees in no band.
BAND, LIKENESS = 6, 0.8
#: Characters hashed at once.
PIECE = 1 << 20

MIX = np.uint64(0x9E3779B97F4A7C15)
_random = np.random.default_rng(13)
PLACES = _random.integers(0, 1 << 64, SAMPLES, "uint64")
WALKED = _random.integers(0, STEPS, SAMPLES)
ODD = _random.integers(0, 1 << 31, SAMPLES, "uint64") * np.uint64(2) + np.uint64(1)
MOVES = _random.integers(0, 2, (STEPS, KINDS), "int64")


def _contexts(codes: np.ndarray) -> np.ndarray:
    """A hash of every ``CONTEXT`` characters in a row."""
    found, width = (codes + np.uint64(1)) * MIX, 1
    while width < CONTEXT:  # twice as many characters each time
        found = found[:-width] * MIX ^ found[width:]
        found = (found ^ found >> np.uint64(29)) * MIX
        width *= 2
    return found ^ found >> np.uint64(32)


def _starts(codes: np.ndarray) -> np.ndarray:
    """For each sample the cut point that follows its place on the ring."""
    padded = np.pad(codes, (CONTEXT, 0))
    starts, nearest = np.zeros(SAMPLES, "int64"), np.full(SAMPLES, 2**64 - 1, "uint64")
    for at in range(0, len(codes), PIECE):
        contexts = _contexts(padded[at : at + PIECE + CONTEXT - 1])[: len(codes) - at]
        chosen = contexts % np.uint64(CUT) == 0
        chosen[0] |= at == 0  # a text is always cut at its start
        cuts = np.flatnonzero(chosen)
        if not len(cuts):
            continue
        ring = contexts[cuts] * MIX
        order = ring.argsort(kind="stable")
        following = order[np.searchsorted(ring[order], PLACES) % len(order)]
        distance = ring[following] - PLACES  # around the ring
        nearer = distance < nearest
        starts[nearer], nearest[nearer] = at + cuts[following[nearer]], distance[nearer]
    return starts


def fingerprint(text: str) -> str:
    """The samples of ``text``, one hexadecimal digit each; all 0 for an empty text."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "uint32").astype("uint64")
    if not len(codes):
        return "0" * SAMPLES
    seen, last = _starts(codes), len(codes) - 1
    for step in range(STEPS):
        going = (step < WALKED) & (seen <= last)
        seen[going] += MOVES[step, (codes[seen[going]] % np.uint64(KINDS)).astype("int64")]
    following = np.pad(codes + np.uint64(1), (0, STEPS + 3))
    three = (following[seen] * MIX ^ following[seen + 1]) * MIX ^ following[seen + 2]
    marks = np.where(seen <= last, np.uint64(1) + (three * ODD >> np.uint64(40)) % np.uint64(15), np.uint64(0))
    return "".join(map("0123456789abcdef".__getitem__, marks.tolist()))


def _shares(block: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The share of samples in each row of ``block`` that equal ``other``, without those beyond the end of both texts."""
    equal = block == other
    beyond = (equal & (other == ord("0"))).sum(axis=1)
    return np.where(beyond < SAMPLES, (equal.sum(axis=1) - beyond) / np.maximum(SAMPLES - beyond, 1), 1.0)


def likeness(a: str, b: str) -> float:
    """The share of equal samples of two fingerprints, 0 to 1; samples beyond the end of both texts don't count."""
    left, right = (np.frombuffer(mark.encode(), "uint8") for mark in (a, b))
    return float(_shares(left[None], right)[0])


def with_fingerprint(docs: DataFrame, text: str = "text", to: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of its whole column ``text``; a null text counts as empty."""

    @F.arrow_udf("string")
    def taken(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([fingerprint(t.as_py() or "") for t in batch], pa.string())

    return docs.withColumn(to, taken(F.col(text)))


def _comparison() -> Compare:
    def compare(left: list[str], right: list[str]) -> Iterator[np.ndarray]:
        block = np.frombuffer("".join(left).encode(), "uint8").reshape(-1, SAMPLES)
        return (_shares(block, np.frombuffer(other.encode(), "uint8")) for other in right)

    return compare


def fingerprint_classes(fingerprints: DataFrame) -> DataFrame:
    """``fingerprint, class_id`` for each fingerprint of ``fingerprints`` (``doc_id, fingerprint``).

    Documents that agree in a band of samples are compared; chains of a
    likeness of 0.8 or more make a class, named by its smallest id. Equal
    fingerprints are one class from the start. Rows without an id are left out.
    """
    rows = fingerprints.filter("doc_id IS NOT NULL").select("doc_id", "fingerprint")
    nodes = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    samples = [(at, F.substring("fingerprint", 1 + at, BAND)) for at in range(0, SAMPLES - BAND + 1, BAND)]
    bands = [F.when(band != F.lit("0" * BAND), F.xxhash64(F.lit(at), band)) for at, band in samples]
    banded = nodes.select("node", F.explode(F.array_compact(F.array(*bands))).alias("bucket")).distinct()
    items = nodes.select("node", F.col("fingerprint").alias("item"), F.lit(SAMPLES).alias("size"))
    links = bucket_links(banded, items, _comparison, LIKENESS)
    classes = connected_components(stage(rows.sparkSession, links, "edit-links"))
    return nodes.join(classes, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("class_id"))


def near_classes(fingerprints: DataFrame) -> DataFrame:
    """``doc_id, class_id`` for the rows of ``fingerprints`` that have an id, by :func:`fingerprint_classes`."""
    rows = fingerprints.filter("doc_id IS NOT NULL").select("doc_id", "fingerprint")
    return rows.join(fingerprint_classes(rows), "fingerprint").select("doc_id", "class_id")
