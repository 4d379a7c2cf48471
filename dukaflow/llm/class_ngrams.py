"""Language-model scores by Brown's class-based bigrams.

Words fall into classes, and a word's probability is that of its class after
the class before it, times that of the word within its class. An exchange
algorithm finds the classes: word after word moves to the class where it raises
the likelihood of the training texts most.

Frequent words are exchanged first, together with the endings (last two bytes)
of all others. Then every other word of the training texts moves from the class
of its ending to the class that its own neighbours make likeliest. A word counts
by its own frequency within its ending, where unseen words have the share of half
an occurrence and stay in the ending's class. What is frequent is a share of all
tokens, so there are at most 10,000 frequent words and 65,792 endings, however
large the corpus. Their tables may therefore be sent to every task. The counts and
classes of rare words, which grow without bound, are joined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dukaflow.llm.tables import corpus_table
from dukaflow.llm.words import words
from dukaflow.sources.snapshots import stage

#: A word is exchanged in turns from one in so many tokens on, and its count is sent to every task from one in so many on.
FREQUENT, WELL_KNOWN = 10_000, 1_000_000
CLASSES = 64
#: Parts of the units that exchange on their own, of which every eighth does so at a time, and rounds over all of them.
PARTS, TURNS, ROUNDS = 64, 8, 3
#: Different words that a task counts before it hands them on, and pairs that it sorts at once.
HELD, SORTED = 500_000, 1 << 22
#: Texts whose rare words are gathered at once.
TEXTS = 4_096

#: Letters A-Z in lower case and white space as blanks.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256))
ENDING = 2


def word_counts(texts: DataFrame) -> DataFrame:
    """``word, n`` over the column ``text``; words are bytes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.record_batch({"word": pa.array(list(seen), pa.binary()), "n": pa.array(list(seen.values()), pa.int64())})

        for batch in batches:
            for text in batch.column(0):
                for some in words(text.as_buffer().to_pybytes(), FOLDED):
                    seen.update(some)
                if len(seen) > HELD:
                    yield counted()
                    seen.clear()
        yield counted()

    return texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Units:
    """What is exchanged: 0 is the end of a text, then frequent words, endings of other words, and last any other ending.

    Texts are kept as places: 0 is their end, then come the well-known words, and then the units, for all other words.
    """

    known: dict[bytes, int]  # the well-known words, each with its place in the next two lists
    unit: np.ndarray
    counts: np.ndarray
    endings: dict[bytes, int]
    size: np.ndarray  # occurrences per unit
    within: np.ndarray  # per unit, log10 of what the counts of its words add up to; 0 where the unit is a word
    tokens: int
    kinds: int

    @property
    def total(self) -> int:
        return len(self.size)

    @property
    def at_places(self) -> np.ndarray:
        """The unit of each place."""
        return np.concatenate([[0], self.unit, np.arange(self.total)]).astype("int32")

    @property
    def frequent(self) -> int:
        """The number of frequent words, which have the first places after the end."""
        return int((self.within[self.unit] == 0).sum())


def units_of(vocabulary: DataFrame, texts: int) -> Units:
    """The units of a corpus of ``texts`` training texts with the word counts ``vocabulary``."""
    n_words, kinds = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens = n_words + texts
    frequent = F.col("n") * FREQUENT >= tokens
    common = vocabulary.filter(F.col("n") * WELL_KNOWN >= tokens).orderBy(F.desc("n"), "word").toArrow()
    others = (
        vocabulary.filter(~frequent)
        .groupBy(F.substring("word", -ENDING, ENDING).alias("ending"))
        .agg(F.sum("n").alias("n"), F.count("*").alias("kinds"))
        .orderBy("ending")
        .collect()
    )
    counts = common["n"].to_numpy().astype("int64")
    n_frequent = int((counts * FREQUENT >= tokens).sum())
    endings = {bytes(r["ending"]): 1 + n_frequent + at for at, r in enumerate(others)}
    other = 1 + n_frequent + len(others)
    known = {word: at for at, word in enumerate(common["word"].to_pylist())}
    unit = np.array([1 + at if at < n_frequent else endings[word[-ENDING:]] for word, at in known.items()], "int32")
    # the end of a text and endings never seen keep the share of half an occurrence
    size = np.array([max(texts, 0.5), *counts[:n_frequent], *(r["n"] for r in others), 0.5])
    within = np.zeros(other + 1)
    within[1 + n_frequent :] = np.log10([*(r["n"] + 0.5 * (r["kinds"] + 1) for r in others), 0.5])
    return Units(known, unit, counts, endings, size, within, tokens, kinds + (texts > 0))


def _packed(numbers: np.ndarray, starts: np.ndarray) -> pa.Array:
    """``numbers`` as entries of packed ones that begin at ``starts``."""
    ends = (np.append(starts, len(numbers)) * numbers.itemsize).astype("int32")
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(numbers)])


def _by_word(words: list[bytes], stands: np.ndarray, each: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Per text its different ``words``, and packed where each of them stands; ``each`` has the number of words per text."""
    coded = pa.array(words, pa.binary()).dictionary_encode()
    kinds = max(len(coded.dictionary), 1)
    key = np.repeat(np.arange(len(each)), each) * kinds + coded.indices.to_numpy()
    order = np.argsort(key, kind="stable")
    key = key[order]
    new = np.flatnonzero(np.diff(key, prepend=-1))
    ends = pa.array(np.searchsorted(key[new], np.arange(len(each) + 1) * kinds), pa.int32())
    different = coded.dictionary.take(pa.array(key[new] % kinds))
    return pa.ListArray.from_arrays(ends, different), pa.ListArray.from_arrays(ends, _packed(stands[order].astype("<i4"), new))


def _read(docs: DataFrame, units: Units) -> DataFrame:
    """Each text as places, with what its well-known words add to the scores and where the rare words still to be looked up stand."""
    shared = docs.sparkSession.sparkContext.broadcast(units)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        u = shared.value
        logs, sizes = np.log10(u.counts + 0.5), np.log10(u.size)
        inner = np.where(u.within[u.unit] != 0, logs - u.within[u.unit], 0.0) + sizes[u.unit]
        first, other, find, ending = 1 + len(u.unit), u.total - 1, u.known.get, u.endings.get
        for batch in batches:
            rows, rare, stands = [], [], []
            for text in batch.column("text"):
                parts, base, score, found, n = [], 0.0, float(sizes[0]), 0, 0
                for some in words(text.as_buffer().to_pybytes(), FOLDED):
                    at = np.fromiter(map(find, some, repeat(-1)), "int32", len(some))
                    unknown = at < 0
                    part = at + 1
                    if unknown.any():
                        left = list(compress(some, unknown))
                        of = np.array([ending(w[-ENDING:], other) for w in left], "int32")
                        part[unknown] = first + of
                        score += (sizes[of] - u.within[of]).sum()
                        rare += left
                        stands.append(n + np.flatnonzero(unknown))
                        at = at[~unknown]
                    base, score, found, n = base + logs[at].sum(), score + inner[at].sum(), found + len(at), n + len(some)
                    parts.append(part)
                sequence = np.concatenate([np.zeros(0, "int32"), *parts]).astype("<i4")
                rows.append((n + 1, sequence.tobytes(), found, float(base), float(score)))
            columns = list(zip(*rows, strict=True)) if rows else [()] * 5
            kinds = (pa.int64(), pa.binary(), pa.int64(), pa.float64(), pa.float64())
            arrays = {name: pa.array(c, k) for name, c, k in zip(("n_tokens", "places", "found", "base", "inner"), columns, kinds, strict=True)}
            each = np.array(columns[0], "int64") - 1 - np.array(columns[2], "int64")
            arrays["rare"], arrays["stands"] = _by_word(rare, np.concatenate([np.zeros(0, "int64"), *stands]), each)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "training": batch.column("training"), **arrays})

    return docs.select("doc_id", "training", "text").mapInArrow(
        read,
        "doc_id long, training boolean, n_tokens long, places binary, found long, base double, inner double, "
        "rare array<binary>, stands array<binary>",
    )


def _sequence(places: pa.Scalar) -> np.ndarray:
    """The places of a text between two ends."""
    return np.pad(np.frombuffer(places.as_buffer(), "<i4").astype("int64"), 1)


def neighbours(texts: DataFrame, at_places: np.ndarray) -> DataFrame:
    """``unit, part, after, after_n, before, before_n``: what follows and precedes each unit in ``texts``, and how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        held, total = 0, int(at_places[-1]) + 1

        def counted() -> pa.RecordBatch:
            pair, n = np.unique(np.concatenate([np.zeros(0, "int64"), *waiting]), return_counts=True)
            return pa.record_batch({"one": (pair // total).astype("int32"), "next": (pair % total).astype("int32"), "n": n})

        for batch in batches:
            for places in batch.column(0):
                sequence = at_places[_sequence(places)].astype("int64")
                waiting.append(sequence[:-1] * total + sequence[1:])
                held += len(sequence)
                if held > SORTED:
                    yield counted()
                    waiting, held = [], 0
        yield counted()

    pairs = texts.select("places").mapInArrow(count, "one int, next int, n long").groupBy("one", "next").agg(F.sum("n").alias("n"))
    after = F.struct(F.col("one").alias("unit"), F.col("next").alias("after"), F.lit(None).cast("int").alias("before"))
    before = F.struct(F.col("next").alias("unit"), F.lit(None).cast("int").alias("after"), F.col("one").alias("before"))
    sides = pairs.select("n", F.inline(F.array(after, before)))

    def listed(side: str, value: str) -> Column:
        return F.sort_array(F.collect_list(F.when(F.col(side).isNotNull(), F.struct(side, "n"))))[value]

    return sides.groupBy("unit", F.pmod(F.hash("unit"), F.lit(PARTS)).alias("part")).agg(
        listed("after", "after").alias("after"), listed("after", "n").alias("after_n"),
        listed("before", "before").alias("before"), listed("before", "n").alias("before_n"),
    )


def _entropy(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1e-300))


def gains(pairs: np.ndarray, after: np.ndarray, before: np.ndarray, twice: float) -> np.ndarray:
    """The log-likelihood of a unit in each class, up to a constant.

    ``pairs`` counts each class after each other without the unit, ``after``
    and ``before`` the classes next to it, and ``twice`` how often it follows itself.
    """
    rows, columns, own = pairs.sum(axis=1) + before, pairs.sum(axis=0) + after, np.diag(pairs)
    gain = (_entropy(pairs + before[:, None]) - _entropy(pairs)).sum(axis=0)
    gain += (_entropy(pairs + after) - _entropy(pairs)).sum(axis=1)
    gain += _entropy(own + after + before + twice) - _entropy(own + after) - _entropy(own + before) + _entropy(own)
    gain -= _entropy(rows + after.sum() + twice) - _entropy(rows)
    return gain - (_entropy(columns + before.sum() + twice) - _entropy(columns))


def _class_pairs(contexts: DataFrame, classes: np.ndarray) -> np.ndarray:
    """How often each class follows each other."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(CLASSES**2)
        for batch in batches:
            for unit, after, n in zip(*batch.columns, strict=True):
                pairs = classes[unit.as_py()] * CLASSES + classes[after.values.to_numpy()]
                seen += np.bincount(pairs, n.values.to_numpy(), CLASSES**2)
        found = np.flatnonzero(seen)
        yield pa.record_batch({"pair": found, "n": seen[found]})

    rows = contexts.select("unit", "after", "after_n").mapInArrow(count, "pair long, n double").groupBy("pair").agg(F.sum("n")).collect()
    pairs = np.zeros(CLASSES**2)
    for pair, n in rows:
        pairs[pair] = n
    return pairs.reshape(CLASSES, CLASSES)


def _mover(classes: np.ndarray, pairs: np.ndarray):
    """A function that moves the units of one part, given as ``contexts``, one after another."""

    def move(part: pa.Table) -> pa.Table:
        at, counted = classes.copy(), pairs.copy()
        rows = sorted(zip(*(part[c].to_pylist() for c in ("unit", "after", "after_n", "before", "before_n")), strict=True))
        for unit, *sides in rows:
            next_, next_n, last, last_n = (np.array(s, "int64") for s in sides)
            twice = float(next_n[next_ == unit].sum())
            after = np.bincount(at[next_], next_n * (next_ != unit), CLASSES)
            before = np.bincount(at[last], last_n * (last != unit), CLASSES)

            def put(into: int, sign: int, after=after, before=before, twice=twice) -> None:
                counted[into] += sign * after
                counted[:, into] += sign * before
                counted[into, into] += sign * twice

            put(at[unit], -1)
            gain = gains(np.maximum(counted, 0), after, before, twice)
            best = int(gain.argmax())
            if gain[best] > gain[at[unit]] + 1e-6:
                at[unit] = best
            put(at[unit], 1)
        units = [r[0] for r in rows]
        return pa.table({"unit": pa.array(units, pa.int32()), "to": pa.array(at[units], pa.int64())})

    return move


def exchanged(contexts: DataFrame, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class of each unit, and how often each class follows each other.

    Units move within their part one after another, knowing each other's moves;
    parts move at the same time. As only every eighth part moves before the
    counts are taken anew, hardly any move rests on outdated ones.
    """
    classes = np.empty(len(size), "int64")
    classes[np.argsort(-size, kind="stable")] = np.arange(len(size)) % CLASSES
    pairs = _class_pairs(contexts, classes)
    for turn in range(ROUNDS * TURNS):
        moving = contexts.filter(F.col("part") % TURNS == turn % TURNS)
        moves = moving.groupBy("part").applyInArrow(_mover(classes, pairs), "unit int, to long").collect()
        classes = classes.copy()
        for unit, to in moves:
            classes[unit] = to
        pairs = _class_pairs(contexts, classes)
    return classes, pairs


def transitions(pairs: np.ndarray, classes: np.ndarray, size: np.ndarray) -> np.ndarray:
    """log10 of each class's probability after each other, smoothed by how many classes follow it at all."""
    shares = np.bincount(classes, size, CLASSES) / size.sum()
    different = (pairs > 0).sum(axis=1, keepdims=True) + 1e-9
    return np.log10(np.maximum((pairs + different * shares) / (pairs.sum(axis=1, keepdims=True) + different), 1e-300))


def _joined(column: pa.Array, kind: str = "<i4") -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a column of packed ones in a row, and how many each entry has."""
    if not len(column):
        return np.zeros(0, kind), np.zeros(0, "int64")
    _, ends, packed = column.cast(pa.binary()).buffers()
    ends = np.frombuffer(ends, "int32")[column.offset : column.offset + len(column) + 1].astype("int64")
    numbers = np.frombuffer(packed or b"", "uint8")[ends[0] : ends[-1]].view(kind)
    return numbers, np.diff(ends) // numbers.itemsize


def _stand_at(starts: np.ndarray, words: pa.Array, stands: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where rare words stand in texts with these ``starts``, and how often each of them does; ``words`` counts them per text."""
    at, times = _joined(stands)
    return at + np.repeat(np.repeat(starts, words), times), times


def own_neighbours(texts: DataFrame, at_places: np.ndarray, classes: np.ndarray, frequent: int) -> DataFrame:
    """``place, word, beside`` per word that is not frequent: a byte for each neighbour in ``texts``, in lists of any length.

    A byte is the class after the word, or that before it plus ``CLASSES``, or twice ``CLASSES`` where the word follows
    itself. ``word`` is null where its place says it.
    """
    nearby = classes[at_places].astype("uint8")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, TEXTS) for b in batches for at in range(0, len(b), TEXTS)):
            places, n = _joined(batch.column("places"))
            starts = np.cumsum(n + 1) - n  # an end before each text, and one after the last
            sequence = np.zeros(len(places) + len(n) + 1, "int32")
            sequence[np.arange(len(places)) + np.repeat(starts - np.cumsum(n) + n, n)] = places
            own, rare = sequence.copy(), batch.column("rare").flatten().dictionary_encode()
            at, times = _stand_at(starts, batch.column("rare").value_lengths().to_numpy(), batch.column("stands").flatten())
            own[at] = len(at_places) + np.repeat(rare.indices.to_numpy(), times)
            at, beside = np.flatnonzero(own > frequent), nearby[sequence]
            first = at[own[at] != own[at - 1]]
            after = np.where(own[at] == own[at + 1], np.uint8(2 * CLASSES), beside[at + 1])
            at, bytes_ = np.concatenate([at, first]), np.concatenate([after, beside[first - 1] + np.uint8(CLASSES)])
            order = np.argsort(own[at])
            at, bytes_ = at[order], bytes_[order]
            new = np.flatnonzero(np.diff(own[at], prepend=-1))
            word = own[at[new]] - len(at_places)
            yield pa.record_batch(
                {
                    "place": pa.array(sequence[at[new]], pa.int32()),
                    "word": rare.dictionary.take(pa.array(word, pa.int32(), mask=word < 0)),
                    "beside": _packed(bytes_, new),
                }
            )

    counted = texts.select("places", "rare", "stands").mapInArrow(count, "place int, word binary, beside binary")
    return counted.groupBy("place", "word").agg(F.collect_list("beside").alias("beside"))


def _steps(following: np.ndarray, size: np.ndarray) -> np.ndarray:
    """log10 of what a step from each class to a word of each other adds to its text, but for the word's own count."""
    return np.where(size > 0, following - np.log10(np.maximum(size, 1e-300)), -300.0)  # a class without words gives none


def classed_words(contexts: DataFrame, units: Units, following: np.ndarray, steps: np.ndarray) -> DataFrame:
    """``place, word, n, to, share`` per row of :func:`own_neighbours`: its count, its class, and its part of its ending's size.

    A word goes to the class that makes its neighbours and itself likeliest. All words move at the same time under the
    same probabilities, so their classes do not depend on how they are dealt to tasks.
    """
    at_places, size, within = units.at_places, units.size, units.within
    weighed = np.concatenate([following.T, steps, np.diag(steps)[None, :]])

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, width = batch.column("beside"), 2 * CLASSES + 1
            bytes_, n = _joined(lists.flatten(), "uint8")
            row = np.repeat(np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy()), n)
            beside = np.bincount(row * width + bytes_, minlength=len(batch) * width).reshape(-1, width).astype("float64")
            n, of = beside[:, CLASSES:].sum(axis=1), at_places[batch.column("place").to_numpy()]
            to = np.round(beside @ weighed, 9).argmax(axis=1)
            columns = {"n": n.astype("int64"), "to": to, "share": size[of] * (n + 0.5) / 10 ** within[of]}
            yield pa.record_batch({"place": batch.column("place"), "word": batch.column("word"), **columns})

    return contexts.mapInArrow(move, "place int, word binary, n long, to long, share double")


def with_scores(docs: DataFrame) -> DataFrame:
    """``doc_id, training, n_tokens, n_known, train_tokens, base_score, score, perplexity`` for each row of ``docs``.

    ``docs`` holds ``doc_id, text, training``; the model is learned from the
    rows marked ``training``. Scores are log10 probabilities of whole texts,
    ``base_score`` by single words and ``score`` by classes. A null text counts
    as empty and has one token, its end. Repeated rows are scored each; without
    training rows every word is as likely as any other.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce("training", F.lit(False)).alias("training"))
    learned = docs.filter("training")
    vocabulary = stage(spark, word_counts(learned), "ngram-words")
    units = units_of(vocabulary, learned.count())
    read = stage(spark, _read(docs, units).withColumn("row", F.monotonically_increasing_id()), "ngram-texts")
    at_places, learned = units.at_places, read.filter("training")
    contexts = stage(spark, neighbours(learned, at_places), "ngram-neighbours")
    classes, pairs = exchanged(contexts, units.size)
    own = own_neighbours(learned, at_places, classes, units.frequent)
    following, size = transitions(pairs, classes, units.size), np.bincount(classes, units.size, CLASSES)
    moved = stage(spark, classed_words(own, units, following, _steps(following, size)), "ngram-classes")

    # what is left of an ending, the share of its unseen words, stays in its class
    ending = units.within != 0
    left = np.where(ending, units.size * 0.5 / 10**units.within, units.size)
    size = np.bincount(classes, left, CLASSES)
    for to, share in moved.groupBy("to").agg(F.sum("share")).collect():
        size[to] += share
    by_place = classes[at_places].astype("uint8")
    well_known = moved.filter("word IS NULL").select("place", "to").toArrow()
    by_place[well_known["place"].to_numpy()] = well_known["to"].to_numpy()

    @F.arrow_udf("binary")
    def classes_of(places: pa.Array, stands: pa.Array, to: pa.Array) -> pa.Array:
        at, n = _joined(places)
        found, ends = by_place[at], np.cumsum(n)
        words = stands.value_lengths().fill_null(0).to_numpy()
        at, times = _stand_at(ends - n, words, stands.flatten())
        found[at] = np.repeat(to.flatten().to_numpy(), times)
        return pa.array([found[end - length : end].tobytes() for end, length in zip(ends, n, strict=True)], pa.binary())

    rare = read.select("row", F.inline(F.arrays_zip(F.col("rare").alias("word"), F.col("stands").alias("stand"))))
    times, seen = F.length("stand") / 4, F.col("n").isNotNull()
    looked_up = rare.join(moved.filter("word IS NOT NULL").select("word", "n", "to"), "word", "left").groupBy("row").agg(
        F.sum(times * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rest"),
        F.sum(F.when(seen, times.cast("long"))).alias("more"),
        F.collect_list(F.when(seen, F.struct("stand", "to"))).alias("moved"),
    )
    classed = read.drop("rare", "stands").join(looked_up, "row", "left").select(
        "doc_id", "training", "n_tokens", "found", "base", "inner", "rest", "more",
        classes_of("places", F.col("moved.stand"), F.col("moved.to")).alias("classes"),
    )
    classed = stage(spark, classed, "ngram-classed")
    end_class = int(classes[0])

    def pairs_of(text: pa.Scalar) -> np.ndarray:
        at = np.pad(np.frombuffer(text.as_buffer(), "uint8").astype("int64"), 1, constant_values=end_class)
        return at[:-1] * CLASSES + at[1:]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(CLASSES**2, "int64")
        for batch in batches:
            for text in batch.column(0):
                seen += np.bincount(pairs_of(text), minlength=CLASSES**2)
        yield pa.record_batch({"pair": np.arange(CLASSES**2), "n": seen})

    pairs = np.zeros(CLASSES**2)
    for pair, n in classed.filter("training").select("classes").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n")).collect():
        pairs[pair] = n
    following = transitions(pairs.reshape(CLASSES, CLASSES), np.arange(CLASSES), size)
    steps = _steps(following, size).ravel()

    @F.arrow_udf("double")
    def by_class(texts: pa.Array) -> pa.Array:
        return pa.array([steps[pairs_of(text)].sum() for text in texts], pa.float64())

    rest, ends = F.coalesce("rest", F.lit(0.0)), int(units.tokens > 0)
    end = float(np.log10(units.size[0] + 0.5)) if ends else float(np.log10(0.5))
    everything = float(np.log10(units.tokens + 0.5 * (units.kinds + 1)))
    return classed.withColumn("score", F.col("inner") + rest + by_class("classes")).select(
        "doc_id",
        "training",
        "n_tokens",
        (F.col("found") + F.coalesce("more", F.lit(0)) + ends).alias("n_known"),
        F.lit(units.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + rest + end - F.col("n_tokens") * everything).alias("base_score"),
        "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def scored_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document, learned from four in five of them, chosen by the checksum of the id as text."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    return with_scores(docs.withColumn("training", ~held_out)).select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"
    )
