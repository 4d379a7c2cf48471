"""Removal of boilerplate lines by the number of sites that carry them.

A line that stands on many sites is a notice, a menu or a licence, not text.
Short lines may recur by chance or habit, so they need many sites; a passage of
more than 50 words is hardly written twice, so a few sites are enough for it.
Per line, a HyperLogLog sketch of its sites is built in every task and merged
by aggregation, so a line that a third of all documents hold reaches the
reducers as a few sketches. Lines whose estimate lies near the threshold get
an exact count of their sites.
"""

from __future__ import annotations

from math import sqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dukaflow.llm.tables import corpus_table, free_name
from dukaflow.sources.snapshots import stage

#: A line on this many sites or more is boilerplate.
MIN_SITES = 10
#: A line of more words than this is boilerplate on far fewer sites.
LONG_WORDS, LONG_LINE_SITES = 50, 3
#: Base-2 logarithm of a sketch's registers; estimates are off by 1.04 / sqrt(registers) on average.
REGISTERS = 10


def line_key(line: Column) -> Column:
    """A hash of a line without outer blanks, in lower case; null for a blank line.

    It is negative if the line has more than ``LONG_WORDS`` words.
    """
    bare = F.lower(F.trim(line))
    # each word but the last takes two signs at least, so most lines are too short to be counted
    long = (F.length(bare) > 2 * LONG_WORDS) & (F.regexp_count(bare, F.lit(r"\S+")) > LONG_WORDS)
    hashed = F.shiftrightunsigned(F.xxhash64(bare), 1)
    return F.when(bare != "", F.when(long, -hashed - 1).otherwise(hashed))


def boilerplate_lines(
    lines: DataFrame, min_sites: int = MIN_SITES, long_line_sites: int = LONG_LINE_SITES
) -> DataFrame:
    """``line, keeper`` of the lines of ``lines`` (``doc_id, site, line``) on ``min_sites`` sites or more.

    For long lines, ``long_line_sites`` are enough. ``line`` is a :func:`line_key`
    and ``keeper`` the smallest id of a document with the line.
    """
    margin = 1 + 4 * 1.04 / sqrt(2**REGISTERS)
    least = F.when(F.col("line") < 0, long_line_sites).otherwise(min_sites)
    spread = stage(
        lines.sparkSession,
        lines.groupBy("line")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", REGISTERS)).alias("sites"), F.min("doc_id").alias("keeper"))
        .filter(F.col("sites") >= least / margin),
        "line-spread",
    )
    sure = spread.filter(F.col("sites") > least * margin)
    near = spread.filter(F.col("sites") <= least * margin)
    counted = (
        lines.join(near.select("line"), "line", "left_semi")
        .groupBy("line", "site")
        .agg(F.lit(1).alias("one"))
        .groupBy("line")
        .agg(F.sum("one").alias("exact"))
        .filter(F.col("exact") >= least)
    )
    return sure.select("line", "keeper").union(near.join(counted, "line").select("line", "keeper"))


def without_boilerplate(
    docs: DataFrame, min_sites: int = MIN_SITES, long_line_sites: int = LONG_LINE_SITES
) -> DataFrame:
    """``docs`` with boilerplate lines cut out of ``text``, and ``lines_removed``.

    ``source`` names a document's site; a missing one counts as one more site.
    A boilerplate line stays in the document with the smallest id that has it,
    so no text is lost. Blank lines never count. A document without such lines
    keeps its text as it was, a null text stays null, and one made of nothing
    else is left with an empty text. ``n_chars``, where present, follows the text. Rows
    that share an id (or have none) are treated as one document.
    """
    split = docs.select(
        "doc_id",
        F.coalesce("source", F.lit("")).alias("site"),
        F.explode(F.array_distinct(F.transform(F.split("text", "\n"), line_key))).alias("line"),
    ).filter("line IS NOT NULL")
    lines = stage(docs.sparkSession, split, "lines")
    surplus = (
        lines.join(boilerplate_lines(lines, min_sites, long_line_sites), "line")
        .filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("doc_id").alias("cut_id"))
        .agg(F.collect_set("line").alias("cut_lines"))
    )
    joined = docs.join(surplus, docs["doc_id"].eqNullSafe(surplus["cut_id"]), "left")
    parts = F.split(docs["text"], "\n")
    kept = F.filter(parts, lambda line: ~F.coalesce(F.array_contains(surplus["cut_lines"], line_key(line)), F.lit(False)))
    cut = surplus["cut_lines"].isNotNull() & docs["text"].isNotNull()
    left = free_name(docs, "kept_lines")
    joined = joined.select(*(docs[c] for c in docs.columns if c != "lines_removed"), F.when(cut, kept).alias(left))
    text = F.when(F.col(left).isNotNull(), F.array_join(left, "\n")).otherwise(F.col("text"))
    removed = F.when(F.col(left).isNotNull(), F.size(F.split("text", "\n")) - F.size(left))
    columns = {
        "text": text.alias("text"),
        "n_chars": F.when(F.col(left).isNotNull(), F.length(text)).otherwise(F.col("n_chars")).alias("n_chars")
        if "n_chars" in docs.columns
        else None,
    }
    return joined.select(
        *(columns.get(c, F.col(c)) for c in docs.columns if c != "lines_removed"),
        F.coalesce(removed, F.lit(0)).alias("lines_removed"),
    )


def cleaned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table without boilerplate lines."""
    return without_boilerplate(corpus_table(spark, folder, "documents"))
