"""Toxicity scores that see through disguised spelling.

Insults are often written with digits for letters, with blanks between the
letters or with letters repeated. Such a passage is taken as the output of a
noisy channel: every sign may stand for several letters, a gap or a repeated
letter may stand for nothing, and Viterbi decoding picks the most likely
letters under a character trigram model counted over the whole corpus. As
blanks between letters hide those between words, the letters of a spaced-out
passage are then parted into the likeliest words. The restored text is scored by
a logistic model over words and word beginnings, fitted on all labelled documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Container, Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dukaflow.llm.tables import corpus_table, likely_among
from dukaflow.sources.snapshots import stage

#: Letters that a digit or sign may stand for.
DISGUISES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t",
}
GAPS = " .*_-"
#: Log-probabilities that the channel changed a letter, opened a gap or repeated a letter.
CHANGED, GAP, REPEATED = math.log(0.3), math.log(0.5), math.log(0.5)

SPACED = re.compile(r"(?<![^\W_])(?:[^\W_][ .*_-]){3,}[^\W_](?![^\W_])")
MIXED = re.compile(r"(?<![\w@$!|+])[^\W\d_]*+[0-9@$!|+][\w@$!|+]*+")
STRETCHED = re.compile(r"(?<![^\W\d_])[^\W\d_]*?([^\W\d_])\1\1[^\W\d_]*+")
WORD = re.compile(r"[^\W\d_]+")
#: Every spaced-out passage holds the first, every stretched word the second; both are found fast.
GAPPED = re.compile(r"[ .*_-][^\W_][ .*_-][^\W_][ .*_-]")
THRICE = re.compile(r"(.)\1\1")

#: Character classes of the language model: 0 for what is no letter, a-z, and the rest of the letters shared out.
CLASSES = 64
#: Characters of a text that are counted at once.
PIECE = 1 << 16
#: A word is known if it is one in so many words of the corpus, or more; so their table may be sent to every task.
KNOWN = 1_000_000
#: Passages between blanks whose restored words a task remembers.
REMEMBERED = 1 << 16
#: The longest word tried when a spaced-out passage is parted.
LONGEST_WORD = 30
#: Weight of the absolute coefficients in the fit: words that matter in a few documents only end at zero.
REGULARISATION = 1e-4


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The class of every code point."""
    of = np.zeros(0x110000, "int32")
    letters = np.array([c for c in range(0x30000) if chr(c).isalpha()])
    of[letters] = 27 + letters % (CLASSES - 27)
    of[97:123] = np.arange(1, 27)
    return of


def _codes(text: str) -> np.ndarray:
    return _classes()[np.frombuffer(text.encode("utf-32-le", "replace"), "uint32")]


def character_model(docs: DataFrame) -> np.ndarray:
    """Log-probabilities of a character class after two others, counted over all of ``docs``.

    Each task sends one row per trigram it has seen; their number is bounded
    by the classes, not by the corpus. Without any text all classes are alike.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(CLASSES**3, "int64")
        for batch in batches:
            for text in batch.column(0):
                lowered = f"\n\n{text.as_py().lower()}\n\n"
                for at in range(0, len(lowered) - 2, PIECE):  # pieces overlap by two characters, so each trigram counts once
                    codes = _codes(lowered[at : at + PIECE + 2])
                    grams, n = np.unique((codes[:-2] * CLASSES + codes[1:-1]) * CLASSES + codes[2:], return_counts=True)
                    seen[grams] += n
        found = np.flatnonzero(seen)
        yield pa.record_batch({"gram": found, "n": seen[found]})

    texts = docs.select("text").filter(F.col("text").isNotNull())
    grams = texts.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    seen = np.full(CLASSES**3, 0.1)
    seen[grams["gram"].to_numpy()] += grams["n"].to_numpy()
    seen = seen.reshape(CLASSES, CLASSES, CLASSES)
    return np.log(seen / seen.sum(axis=2, keepdims=True)).astype("float32")


def known_words(docs: DataFrame) -> dict[str, int]:
    """The words that are not very rare in ``docs``, and how often they occur."""
    counted = (
        docs.select(F.explode(F.split(F.lower("text"), r"\P{L}+")).alias("word"))
        .filter(F.length("word").between(1, LONGEST_WORD))
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    counted = stage(docs.sparkSession, counted, "toxicity-words")
    total = counted.agg(F.sum("n")).first()[0] or 0
    known = counted.filter(F.col("n") * KNOWN >= total).toArrow()
    return dict(zip(known["word"].to_pylist(), known["n"].to_pylist(), strict=True))


class Restorer:
    """Undoes disguises under a character model and the counts of known words."""

    def __init__(self, model: np.ndarray, words: dict[str, int] | None = None):
        self.likely = model.tolist()
        self.words = words or {}
        self.total = sum(self.words.values()) + 10
        self.decoded = lru_cache(maxsize=50_000)(self.decode)

    def decode(self, passage: str) -> str:
        """The most likely letters behind ``passage``, by Viterbi over pairs of classes."""
        of = _classes()
        paths = {(0, 0): (0.0, "")}
        before = ""
        for sign in passage:
            choices = [(letter, CHANGED) for letter in DISGUISES.get(sign, "")]
            if sign in GAPS:
                choices = [("", GAP)]
            elif not choices:
                choices = [(sign, 0.0)] + [("", REPEATED)] * (sign == before)
            before = sign
            reached: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (score, letters) in paths.items():
                for letter, cost in choices:
                    if letter:
                        c = int(of[ord(letter)])
                        key, value = (b, c), score + cost + self.likely[a][b][c]
                    else:
                        key, value = (a, b), score + cost
                    if key not in reached or value > reached[key][0]:
                        reached[key] = (value, letters + letter)
            paths = reached
        return max((score + self.likely[a][b][0], letters) for (a, b), (score, letters) in paths.items())[1]

    def parted(self, letters: str) -> str:
        """``letters`` with spaces between the likeliest words; an unknown word is ten times rarer with each letter."""
        best = [(0.0, 0)]
        for end in range(1, len(letters) + 1):
            reached = []
            for start in range(max(0, end - LONGEST_WORD), end):
                n = self.words.get(letters[start:end]) or 10.0 ** (start - end)
                reached.append((best[start][0] + math.log(n / self.total), start))
            best.append(max(reached))
        words, end = [], len(letters)
        while end:
            start = best[end][1]
            words.append(letters[start:end])
            end = start
        return " ".join(reversed(words))

    def _mixed(self, match: re.Match) -> str:
        passage = match.group()
        inner = passage.rstrip("!|+")  # signs that end a word are punctuation
        disguised = WORD.search(inner) and not inner.isalpha()
        return self.decoded(inner) + passage[len(inner) :] if disguised else passage

    def _closed_up(self, text: str) -> str:
        """``text`` in lower case without gaps between letters."""
        text = text.lower()
        return SPACED.sub(lambda m: self.parted(self.decoded(m.group())), text) if GAPPED.search(text) else text

    def _plain(self, text: str) -> str:
        return STRETCHED.sub(lambda m: self.decoded(m.group()), MIXED.sub(self._mixed, text))

    def restore(self, text: str) -> str:
        """``text`` in lower case with its disguised passages restored."""
        return self._plain(self._closed_up(text))

    def reader(self, weighed: Container[str] | None = None) -> Callable[[str], set[str]]:
        """A function that gives the words of a restored text, or those of their :func:`features` that are ``weighed``.

        Only gaps reach across blanks, so each different passage between blanks is restored once.
        """

        @lru_cache(maxsize=REMEMBERED)
        def read(passage: str) -> tuple[str, ...]:
            plain = passage.isalpha() and not THRICE.search(passage)
            words = [passage] if plain else WORD.findall(self._plain(passage))
            return tuple(words if weighed is None else (f for f in features(words) if f in weighed))

        return lambda text: set().union(*map(read, set(self._closed_up(text).split())))


def features(words: Iterable[str]) -> set[str]:
    """``words`` (closed by ``.``) and their first four and five letters."""
    return {f for w in words for f in (f"{w}.", w[:4], w[:5])}


def features_of(words: str) -> Column:
    """The :func:`features` of a column of words between spaces, some of them repeated.

    An expression of Spark, as in Python the strings of one batch would take hundreds of megabytes.
    """
    found = F.filter(F.split(words, " "), lambda w: w != "")
    return F.flatten(F.transform(found, lambda w: F.array(F.concat(w, F.lit(".")), F.substring(w, 1, 4), F.substring(w, 1, 5))))


@dataclass
class ToxicityModel:
    """A character model, the counts of known words, and the weights of words and word beginnings."""

    characters: np.ndarray
    words: dict[str, int] = field(default_factory=dict)
    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -20.0


def fit(docs: DataFrame, labels: DataFrame, regularisation: float = REGULARISATION) -> ToxicityModel:
    """A model of ``labels.toxic`` for the texts of ``docs``.

    Characters and words are counted over all of ``docs``, and the classifier
    is fitted on every labelled document. A document labelled twice counts as
    toxic if either label says so, and equal texts count once. Without both
    kinds of label every score is near 0.
    """
    # imported here, as every task that restores or scores texts loads this module and would hold them in memory
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import CountVectorizerModel

    spark = docs.sparkSession
    characters, words = character_model(docs), known_words(docs)
    shared = spark.sparkContext.broadcast((characters, words))

    @F.arrow_udf("string")
    def restored_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        read = Restorer(*shared.value).reader()
        for batch in batches:
            yield pa.array([" ".join(sorted(read(t.as_py()))) for t in batch], pa.string())

    judged = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    # texts are long: labels meet their digests, and only the words of a text are shuffled
    texts = likely_among(docs.select("doc_id", "text").filter(F.col("text").isNotNull()), judged, "doc_id")
    digest = F.md5("text").alias("digest")
    kinds_of_text = (
        texts.select("doc_id", digest).join(judged, "doc_id").groupBy("digest").agg(F.max("toxic").cast("double").alias("label"))
    )
    read = texts.select(digest, restored_words("text").alias("words")).dropDuplicates(["digest"])
    rows = stage(spark, read.join(kinds_of_text, "digest").select("label", "words"), "toxicity-training")
    kinds = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(kinds) < 2:
        return ToxicityModel(characters, words)
    vocabulary = [
        r["feature"]
        for r in rows.filter("label = 1")
        .select(F.explode(F.array_distinct(features_of("words"))).alias("feature"))
        .groupBy("feature")
        .count()
        .filter(F.col("count") >= max(2, kinds[1.0] / 100))
        .orderBy("feature")
        .collect()
    ]
    if not vocabulary:
        return ToxicityModel(characters, words)
    counted = CountVectorizerModel.from_vocabulary(vocabulary, "features", "x")
    vectors = counted.setBinary(True).transform(rows.select("label", features_of("words").alias("features")))
    vectors = stage(spark, vectors.select("label", "x"), "toxicity-vectors")
    fitted = LogisticRegression(featuresCol="x", regParam=regularisation, elasticNetParam=1.0, maxIter=60, standardization=False).fit(vectors)
    weights = {f: float(w) for f, w in zip(vocabulary, fitted.coefficients.toArray(), strict=True) if w}
    return ToxicityModel(characters, words, weights, float(fitted.intercept))


def with_toxicity(docs: DataFrame, model: ToxicityModel, to: str = "toxicity") -> DataFrame:
    """``docs`` with the score of its whole ``text`` in column ``to``: 0 to 1, higher is more toxic.

    A null text counts as empty and gets the score of a text without any
    weighed word. Rows are scored one by one, so repeated rows, other columns
    and an empty table pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights, bias = shared.value.weights, shared.value.bias
        read = Restorer(shared.value.characters, shared.value.words).reader(weights)

        def likely(text: str) -> float:
            total = bias + sum(map(weights.__getitem__, sorted(read(text))))
            return 1 / (1 + math.exp(-max(-40.0, min(40.0, total))))

        for batch in batches:
            yield pa.array([likely(t.as_py() or "") for t in batch], pa.float64())

    return docs.withColumn(to, score(F.col("text")))


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: one in five, by the checksum of its id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    model = fit(docs, corpus_table(spark, folder, "labels").filter(~held_out()))
    return with_toxicity(docs, model, "score").select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
