"""URL filters: listed rules first, then association rules mined from labelled pages.

FP-growth finds the combinations of URL tokens that go with a bad label.
Rules need support and confidence, and a rule that a shorter one covers is
dropped. To match, each token leads through an inverted index to the rules
that hold it; a rule fits a URL that has all of its tokens. Everything runs as
built-in functions inside Spark.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dukaflow.llm.tables import corpus_table

#: Host, start of the path, and verdict. A rule holds for its host and all subdomains; the longest one that fits wins.
LISTED = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
#: Share of labelled pages with a rule's tokens and a bad label, and share of bad labels among those with its tokens.
SUPPORT, CONFIDENCE = 0.001, 0.6
#: The fewest bad pages that make a rule, and by how many standard errors its share of bad labels must exceed the overall one.
LEAST_PAGES, CLEARLY = 10, 4
BAD = "label:bad"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """The host (ASCII letters in lower case) and the path of a URL; both empty for a null or a URL without ``://``."""
    address = F.expr(f"CASE WHEN contains(`{url}`, '://') THEN substr(`{url}`, instr(`{url}`, '://') + 3) ELSE '' END")
    host = F.translate(F.regexp_extract(address, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(address, r"^[^/?#]*([^?#]*)", 1)


def listed_rule(host: Column, path: Column, listed=LISTED) -> Column:
    """The longest listed rule that fits, as ``rule`` and ``verdict``; null if none does."""
    longest_first = sorted(listed, key=lambda r: (-len(r[0] + r[1]), r))
    return F.coalesce(
        *(
            F.when(
                ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(start)),
                F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")),
            )
            for name, start, verdict in longest_first
        )
    )


def tokens(url: str = "url") -> Column:
    """The distinct tokens of a URL: parts of its host, words of its path and names of its parameters."""
    host, path = host_and_path(url)
    words = F.filter(F.split(path, "[/._-]+"), lambda w: ~F.regexp_like(w, F.lit(r"^\d*$")))
    names = F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit(r"[?&]([^=&#]+)"), F.lit(1))
    return F.array_distinct(
        F.concat(
            F.transform(F.filter(F.split(host, r"\."), lambda w: w != ""), lambda w: F.concat(F.lit("host:"), w)),
            F.transform(words, lambda w: F.concat(F.lit("path:"), w)),
            F.transform(names, lambda w: F.concat(F.lit("name:"), w)),
        )
    )


def _fitting(sets: DataFrame, rules: DataFrame) -> DataFrame:
    """``key, rule_id, confidence, size`` for each rule whose tokens are all in a set of ``sets`` (``key, tokens``)."""
    index = rules.select("rule_id", "confidence", F.size("tokens").alias("size"), F.explode("tokens").alias("token"))
    return (
        sets.select("key", F.explode("tokens").alias("token"))
        .join(index, "token")
        .groupBy("key", "rule_id", "confidence", "size")
        .agg(F.count("*").alias("held"))
        .filter("held = size")
    )


def mined_rules(labelled: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """``rule_id, tokens, confidence``: token combinations of ``labelled`` (``url, bad``) that go with a bad label.

    A rule needs ``LEAST_PAGES`` bad pages and clearly more bad labels than
    pages have overall, so labels that don't depend on the URL give none. One
    whose tokens include all those of another rule is left out.
    """
    pages, bad = labelled.agg(F.count("*"), F.count_if("bad")).first()
    share = bad / max(pages, 1)
    label = F.when(F.col("bad"), F.array(F.lit(BAD))).otherwise(F.array().cast("array<string>"))
    baskets = labelled.select(F.concat(tokens(), label).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, max(support, LEAST_PAGES / max(pages, 1))), minConfidence=confidence).fit(baskets)
    fitting = F.col("support") * pages / F.col("confidence")
    rules = (
        model.associationRules.filter(F.array_contains("consequent", BAD))
        .filter(F.round(F.col("support") * pages) >= LEAST_PAGES)
        .filter(F.col("confidence") - share > CLEARLY * F.sqrt(share * (1 - share) / fitting))
        .select(F.array_sort("antecedent").alias("tokens"), "confidence")
        .withColumn("rule_id", F.xxhash64("tokens"))
    )
    covered = (
        _fitting(rules.select(F.col("rule_id").alias("key"), "tokens"), rules)
        .filter("key <> rule_id")
        .select(F.col("key").alias("rule_id"))
    )
    return rules.join(covered, "rule_id", "left_anti")


def judged(pages: DataFrame, rules: DataFrame, listed=LISTED) -> DataFrame:
    """``page_id, url, host, path, rule, verdict, confidence`` for every row of ``pages``.

    ``rule`` is the listed rule that fits, or null; then ``verdict`` is
    ``block`` if a mined rule fits (``confidence`` is that of the surest) and
    ``allow`` otherwise, as for a null URL. Equal URLs are matched once.
    """
    blocked = (
        _fitting(pages.select(F.col("url").alias("key")).distinct().select("key", tokens("key").alias("tokens")), rules)
        .groupBy(F.col("key").alias("mined_url"))
        .agg(F.max("confidence").alias("confidence"))
    )
    host, path = host_and_path()
    rows = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    fits = listed_rule(F.col("host"), F.col("path"), listed)
    mined = F.when(F.col("confidence").isNotNull(), F.lit("block")).otherwise(F.lit("allow"))
    return rows.join(blocked, F.col("url") == F.col("mined_url"), "left").select(
        *rows.columns,
        fits["rule"].alias("rule"),
        F.coalesce(fits["verdict"], mined).alias("verdict"),
        "confidence",
    )


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on the whole ``pages`` table.

    The number in a page's path names its document; a label of low quality
    or toxicity for that document counts as bad.
    """
    pages = corpus_table(spark, folder, "pages")
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    labels = corpus_table(spark, folder, "labels").groupBy("doc_id").agg(F.max(bad).alias("bad"))
    document = F.regexp_extract("url", r"://[^/]*/(?:[^?#]*/)?(\d+)", 1).try_cast("long")
    labelled = pages.select("url", document.alias("doc_id")).join(labels, "doc_id").select("url", "bad")
    return judged(pages, mined_rules(labelled.filter("bad IS NOT NULL")))
