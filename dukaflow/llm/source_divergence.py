"""How far the sources of a corpus differ in their words.

Each source of a language is a distribution over the language's common terms.
Two sources are compared by the sum of (p - q)^2 / (p + q) over all terms, and
each source is told from its language by the terms that it uses most
excessively. Shares are whole billionths and every step is exact, so a repeated
audit gives the same figures to the last digit.

Most terms are rare: in a source they occur once, twice or not at all. So terms
are taken 64 at a time, and each source holds a bitmap of them per count. The
number of terms that one source has c times and another d times is the popcount
of two bitmaps joined by AND, and all those terms add the same amount. Terms that
a source lacks are the complement of its other bitmaps.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dukaflow.llm.tables import corpus_table
from dukaflow.llm.words import words
from dukaflow.sources.snapshots import stage

#: Documents of a language that a term must be in to count, and terms listed per source.
LEAST_DOCUMENTS, TOP_TERMS = 10, 10
#: Shares are counted in parts of this.
WHOLE = 1_000_000_000
#: Terms of one bitmap, and pairs of bitmaps compared at once.
BITS, AT_ONCE = 64, 1 << 21
#: Different terms that a task counts before it hands them on.
HELD = 500_000

#: Letters A-Z in lower case, other ASCII signs as blanks, and the bytes of all other characters as they are.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, total, leads`` for the common terms of each language.

    ``n`` counts a term in a source and ``total`` in its language; ``leads``
    marks one row per term. Every source also has a row with a null term.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict = defaultdict(lambda: (Counter(), Counter()))

        def counted() -> pa.RecordBatch:
            rows = [(lang, source, term, n, seen[term]) for (lang, source), (all_, seen) in found.items() for term, n in all_.items()]
            rows += [(lang, source, None, 0, 0) for lang, source in found]
            columns = list(zip(*rows, strict=True)) or [()] * 5
            kinds = (pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64())
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            arrays[2] = arrays[2].cast(pa.string())
            found.clear()
            return pa.record_batch(arrays, ["lang", "source", "term", "n", "docs"])

        for batch in batches:
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
                all_, seen = found[lang, source]
                own: set[bytes] = set()
                for terms in words(text.as_buffer().to_pybytes(), FOLDED):
                    all_.update(terms)
                    own.update(terms)
                seen.update(own)
            if sum(len(all_) for all_, _ in found.values()) > HELD:
                yield counted()
        yield counted()

    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    of_term = Window.partitionBy("lang", "term")
    return (
        texts.mapInArrow(count, "lang string, source string, term string, n long, docs long")
        .repartition("lang", "term")  # tasks have summed already, so this is the only shuffle
        .groupBy("lang", "source", "term")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .withColumn("common", F.sum("docs").over(of_term) >= LEAST_DOCUMENTS)
        .withColumn("total", F.sum("n").over(of_term))
        .withColumn("leads", F.col("term").isNotNull() & (F.col("source") == F.min("source").over(of_term)))
        .filter("common OR term IS NULL")
        .select("lang", "source", "term", "n", "total", "leads")
    )


def share(n: str, all_terms: str, kinds: str) -> Column:
    """The smoothed share of a term that occurs ``n`` times, in billionths and never 0; without any terms it means nothing."""
    return F.expr(f"1 + CAST({n} + 2 AS DECIMAL(20, 0)) * {WHOLE} div CAST(greatest({all_terms} + 2 * {kinds}, 1) AS DECIMAL(20, 0))")


def compared(known: dict[str, list[tuple[str, int]]]):
    """A function over rows ``lang, source, term, p``, sorted by language and term, that sums what pairs of sources differ.

    ``known`` lists each language's sources with the share of a term they lack.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        places = {lang: {source: at for at, (source, _) in enumerate(sources)} for lang, sources in known.items()}
        levels: dict[tuple[int, int], int] = {}  # the bitmap of each source and share
        lang = term = None
        bit = 0

        def add() -> None:
            if not bit:
                return
            full, size = (1 << bit) - 1, len(known[lang])
            lacking = [full] * size
            for (source, _), mask in levels.items():
                lacking[source] &= ~mask
            rows = sorted([(s, p, m) for (s, p), m in levels.items()] + [(s, known[lang][s][1], m) for s, m in enumerate(lacking)])
            source, shares, masks = (np.array(c, kind) for c, kind in zip(zip(*rows, strict=True), ("int64", "int64", "uint64"), strict=True))
            starts = np.searchsorted(source, np.arange(size))
            by_row = np.empty((len(rows), size), "int64")
            step = max(1, AT_ONCE // len(rows))
            for at in range(0, len(rows), step):
                p, own = shares[at : at + step, None], masks[at : at + step, None]
                apart = (p - shares) ** 2 // (p + shares)
                apart *= np.bitwise_count(own & masks)
                by_row[at : at + step] = np.add.reduceat(apart, starts, axis=1)
            sums[lang] = sums.get(lang, 0) + np.add.reduceat(by_row, starts, axis=0)

        for batch in batches:
            for row_lang, source, row_term, p in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (row_lang, row_term) != (lang, term):
                    if row_lang != lang or bit == BITS:
                        add()
                        levels, bit = {}, 0
                    lang, term = row_lang, row_term
                    bit += 1
                key = places[lang][source], p
                levels[key] = levels.get(key, 0) | 1 << bit - 1
        add()
        for lang, values in sums.items():
            names = pa.array([source for source, _ in known[lang]], pa.string())
            one, other = np.nonzero(values)
            yield pa.record_batch(
                {"lang": pa.array([lang] * len(one), pa.string()), "source": names.take(pa.array(one)),
                 "item": names.take(pa.array(other)), "value": pa.array(values[one, other])}
            )

    return compare


def source_divergence(docs: DataFrame) -> DataFrame:
    """``lang, source, part, item, value, rank`` for each source of each language of ``docs`` (``text, lang, source``).

    Part ``pair`` ranks the other sources of the language by how far they
    differ, part ``term`` the ten terms that the source uses most in excess of
    its language. Rank 1 has the largest value; ties go by item. Nulls count as
    empty text. A source without terms is compared like any other, and a
    language without common terms has values of 0. An empty table gives no
    rows. The list of sources is sent to every task: the result holds a row
    per pair of them, so it is the far smaller of the two.
    """
    spark = docs.sparkSession
    counts = stage(spark, term_counts(docs), "divergence-terms")
    of_lang = Window.partitionBy("lang")
    sources = counts.groupBy("lang", "source").agg(F.sum("n").alias("own"), F.count_if("leads").alias("leading")).select(
        "lang", "source", "own", F.sum("own").over(of_lang).alias("all"), F.sum("leading").over(of_lang).alias("kinds")
    )
    sources = stage(spark, sources.withColumn("lacking", share("0", "own", "kinds")), "divergence-sources")
    known: dict[str, list[tuple[str, int]]] = defaultdict(list)
    for r in sources.orderBy("lang", "source").collect():
        known[r["lang"]].append((r["source"], r["lacking"]))
    shares = counts.filter("term IS NOT NULL").join(sources, ["lang", "source"]).select(
        "lang", "source", "term", "total",
        share("n", "own", "kinds").alias("p"),
        share("total", "`all`", "kinds").alias("q"),
    )
    by_frequency = ("lang", F.desc("total"), "term")  # neighbours are about equally frequent, so a source has few counts among them
    apart = (
        shares.select("lang", "source", "term", "total", "p")
        .repartitionByRange(*by_frequency)
        .sortWithinPartitions(*by_frequency)
        .select("lang", "source", "term", "p")
        .mapInArrow(compared(dict(known)), "lang string, source string, item string, value long")
    )
    others = sources.select("lang", F.col("source").alias("item"))
    pairs = sources.select("lang", "source").join(others, "lang").withColumn("value", F.lit(0).cast("long")).unionByName(apart)
    pairs = pairs.filter("source <> item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    excess = shares.filter("p > q").select(
        "lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value")
    )
    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ("lang", "source", "part", "item", "value", "rank")
    pair = pairs.withColumn("part", F.lit("pair")).withColumn("rank", ranked).select(*columns)
    term = excess.withColumn("part", F.lit("term")).withColumn("rank", ranked).filter(F.col("rank") <= TOP_TERMS).select(*columns)
    return pair.unionByName(term)


def diverging_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of the whole ``documents`` table."""
    return source_divergence(corpus_table(spark, folder, "documents"))
