"""Benchmark passages inside training texts, found by spaced seeds.

Fixed masks pick some of the words in a window and ignore the others, so two
passages that differ in the ignored places still have equal hashes. The hashes
of every window of the benchmark are joined with those of every window of the
corpus; around each hit, the two texts are compared word by word.

The benchmark side of the join is broadcast in blocks of a fixed number of
hashes, so its size is bounded however long the benchmark is. Everything runs
as built-in functions inside Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dukaflow.llm.tables import corpus_table

#: The words that a window's hash covers (1) or ignores (0). Wherever a fifth of 13 to 20 words are changed, at least
#: one mask still hits.
MASKS = ("1100100101", "1010001110", "1111100000")
SPAN = len(MASKS[0])
#: Words compared at once around a hit, the fewest words of an overlap, and the share that must be equal.
WIDTH, LEAST_WORDS, SIMILARITY = 20, 13, 0.8
#: Hashes broadcast at once.
BLOCK = 1_000_000


def words(text: str) -> Column:
    """The words of a column in lower case; anything but letters and digits parts them."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _windows(frame: DataFrame, tokens: str, at: str, masks: tuple[str, ...]) -> DataFrame:
    """``frame`` with a row for each window of column ``tokens`` and mask: its start ``at`` and its ``seed``."""
    placed = frame.filter(F.size(tokens) >= SPAN).select(
        "*", F.explode(F.sequence(F.lit(0), F.size(tokens) - SPAN)).alias(at)
    )
    # every word is hashed once for all masks, which also keeps the compiled loop small enough to run fast
    hashed = [F.xxhash64(F.get(tokens, F.col(at) + i)).alias(f"_word{i}") for i in range(SPAN)]
    seeds = [
        F.xxhash64(F.lit(n), *(F.col(f"_word{i}") for i, used in enumerate(mask) if used == "1"))
        for n, mask in enumerate(masks)
    ]
    return placed.select("*", *hashed).select(*placed.columns, F.explode(F.array(*seeds)).alias("seed"))


def overlaps(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, item_id, similarity, hits``: documents of ``docs`` that hold a passage of an item.

    Compared are all runs of ``WIDTH`` words around a hit, as far as both texts go;
    at least ``LEAST_WORDS`` words must overlap and the given share of them be
    equal. ``similarity`` is the best share found. Items and documents with
    fewer words than that (null and empty texts among them) match nothing.
    Repeated rows are found each and reported once per pair of ids.
    """
    items = benchmark.select("item_id", words("text").alias("item_words"))
    seeds = _windows(items, "item_words", "item_at", MASKS).select("seed", "item_id", "item_at", "item_words")
    blocks = -(-seeds.count() // BLOCK) or 1
    texts = docs.select("doc_id", words("text").alias("doc_words"))
    windows = _windows(texts, "doc_words", "doc_at", MASKS)
    hits = None
    for block in range(blocks):
        part = seeds.filter(F.pmod("seed", F.lit(blocks)) == block) if blocks > 1 else seeds
        found = windows.join(F.broadcast(part), "seed")
        hits = found if hits is None else hits.union(found)
    flank = WIDTH - SPAN
    before = F.least(F.lit(flank), "doc_at", "item_at")
    after = F.least(F.lit(WIDTH), F.size("doc_words") - F.col("doc_at"), F.size("item_words") - F.col("item_at"))
    # cut out first, so that no row behind the join carries all of a document's words
    near = hits.select(
        "doc_id",
        "item_id",
        before.alias("before"),
        after.alias("after"),
        F.slice("doc_words", F.col("doc_at") - before + 1, before + after).alias("doc_run"),
        F.slice("item_words", F.col("item_at") - before + 1, before + after).alias("item_run"),
    )
    # a bit per place: the last one is for the word WIDTH - 1 places behind the start of the hit
    same = F.zip_with("doc_run", "item_run", lambda a, b: (a == b).cast("int"))
    equal = F.aggregate(same, F.lit(0), lambda bits, bit: bits * 2 + bit)
    compared = near.select(
        "doc_id",
        "item_id",
        "before",
        "after",
        F.call_function("shiftleft", equal, F.lit(WIDTH) - F.size("doc_run") + F.col("before")).alias("equal"),
    )
    shares = []
    for ahead in range(flank + 1):
        length = F.least(F.lit(ahead), "before") + F.least(F.lit(WIDTH - ahead), "after")
        run = F.lit(((1 << WIDTH) - 1) << ahead)
        shares.append(F.when(length >= LEAST_WORDS, F.bit_count(F.col("equal").bitwiseAND(run)) / length))
    return (
        compared.select("doc_id", "item_id", F.greatest(*shares).alias("share"))
        .groupBy("doc_id", "item_id")
        .agg(F.max("share").alias("similarity"), F.count_if(F.col("share") >= similarity).alias("hits"))
        .filter(F.col("similarity") >= similarity)
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage.

    Rows that share an id go together; a row without an id stays, as no
    result can name it.
    """
    found = overlaps(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage in the whole ``documents`` table."""
    return overlaps(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"))
