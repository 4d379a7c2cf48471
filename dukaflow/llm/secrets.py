"""Secret scans that read only the texts a rule can match.

A trigram index lists, per trigram, the documents that hold it. From the
regular expression of each rule follows a Boolean query over trigrams: the
sets of trigrams of which every match must hold at least one whole set. The
posting lists of a set are intersected, and the rule's expression runs only on
the documents left. A rule whose matches need hold no trigram, such as a long
run of hexadecimal digits, is run on every text.

Only trigrams that some rule asks for are indexed. Everything runs as built-in
functions inside Spark.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as op
from re import _parser as parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dukaflow.llm.tables import corpus_table


@dataclass(frozen=True)
class Rule:
    """One kind of secret: its expression, and the group that must have ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Kinds of secret that every scan reports, in the order in which equal starts are listed.
BASE_RULES = [
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
]
#: Further kinds, each with a fixed beginning that the index can look up.
KEY_RULES = [
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abps]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
]
RULES = [*BASE_RULES, *KEY_RULES]

Query = set[frozenset[str]]
#: A query that every text meets.
ANY: Query = {frozenset()}
#: Strings followed side by side before they are turned into trigrams.
MOST_STRINGS = 32


def _both(a: Query, b: Query) -> Query:
    sets = {x | y for x in a for y in b}
    return {s for s in sets if not any(other < s for other in sets)}


def _held(strings: set[str]) -> Query:
    """What a text must hold if it holds one of ``strings``."""
    if any(len(s) < 3 for s in strings):
        return ANY
    return _both({frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}, ANY)


def _sequence(items) -> tuple[set[str] | None, Query]:
    """The strings that ``items`` can match if they are few (else None), and the query for them."""
    strings, query, whole = {""}, ANY, True
    for kind, value in items:
        some, needed = _item(kind, value)
        if some is not None and len(strings) * len(some) <= MOST_STRINGS:
            strings = {a + b for a in strings for b in some}
        else:
            query = _both(_both(query, _held(strings)), needed)
            strings, whole = {""}, False
    return (strings if whole else None), _both(query, _held(strings))


def _item(kind, value) -> tuple[set[str] | None, Query]:
    if kind is op.LITERAL:
        return {chr(value).lower()}, ANY
    if kind is op.IN and all(k is op.LITERAL for k, _ in value) and len(value) <= 4:
        return {chr(v).lower() for _, v in value}, ANY
    if kind is op.SUBPATTERN:
        return _sequence(value[-1])
    if kind is op.BRANCH:
        found = [_sequence(branch) for branch in value[1]]
        strings = None if any(s is None for s, _ in found) else set().union(*(s for s, _ in found))
        return strings, _both(set().union(*(q for _, q in found)), ANY)
    if kind is op.MAX_REPEAT:
        least, most, items = value
        strings, query = _sequence(items)
        if (least, most) == (0, 1) and strings is not None:
            return strings | {""}, ANY
        return None, query if least else ANY
    return None, ANY


def trigram_query(pattern: str) -> Query:
    """Sets of lower-case trigrams; a text that ``pattern`` matches holds all of at least one set.

    One empty set means that the pattern asks for no trigram.
    """
    return _sequence(parser.parse(pattern))[1]


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Posting lists: a row ``gram, doc_id`` for each of ``trigrams`` (by number) in a document."""
    folded = docs.select("doc_id", F.lower("text").alias("folded"))
    held = [F.when(F.contains("folded", F.lit(gram)), F.lit(n)) for n, gram in enumerate(trigrams)]
    return folded.select("doc_id", F.explode(F.array_compact(F.array(*held))).alias("gram"))


def candidates(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """``doc_id, rules``: per document the rules it may match, as the bits of a number.

    Rules without a trigram query are not looked up.
    """
    sets = [(n, s) for n, rule in enumerate(rules) for s in trigram_query(rule.pattern) if s]
    trigrams = sorted(set().union(*(s for _, s in sets)))
    asked = [
        F.struct(
            F.lit(trigrams.index(gram)).alias("gram"),
            F.lit(number).alias("set"),
            F.lit(1 << rule).alias("rule"),
            F.lit(1 << place).cast("long").alias("bit"),
            F.lit((1 << len(s)) - 1).cast("long").alias("all"),
        )
        for number, (rule, s) in enumerate(sets)
        for place, gram in enumerate(sorted(s))
    ]
    queries = docs.sparkSession.range(1).select(F.inline(F.array(*asked)))
    return (
        trigram_index(docs, trigrams)
        .join(queries, "gram")
        .groupBy("doc_id", "set", "rule", "all")
        .agg(F.bit_or("bit").alias("held"))
        .filter("held = all")
        .groupBy("doc_id")
        .agg(F.bit_or("rule").alias("rules"))
    )


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Start, order, end and kind of each match, from the lengths of the matches and of the text between them."""
    found = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("before"),
        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)).alias("value"),
    )
    span = "struct<start:bigint,order:int,end:bigint,kind:string>"

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["before"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        here = F.array(F.struct(start.alias("start"), F.lit(order), end.alias("end"), F.lit(rule.kind)).cast(span))
        kept = F.coalesce(F.length(part["value"]) >= rule.least, F.lit(False))
        return F.struct(
            end.cast("long").alias("at"),
            F.when(kept, F.concat(state["spans"], here)).otherwise(state["spans"]).alias("spans"),
        )

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{span}>").alias("spans"))
    return F.when(F.regexp_like(text, F.lit(rule.pattern)), F.aggregate(found, start, add, lambda s: s["spans"]))


def find_secrets(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """``doc_id, secrets`` for every row of ``docs``.

    ``secrets`` lists ``start, order, end, kind`` of the leftmost matches of
    each rule that do not overlap, by start; positions count code points and
    ``end`` is exclusive. A null text counts as empty. Rows that share an id
    (or have none) are looked up together and matched one by one.
    """
    rules = rules or RULES
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    chosen = candidates(texts, rules).withColumnRenamed("doc_id", "candidate")
    found = []
    for n, rule in enumerate(rules):
        match = _spans(F.col("text"), rule, n)
        looked_up = trigram_query(rule.pattern) != ANY
        found.append(F.when(F.col("rules").bitwiseAND(1 << n) != 0, match) if looked_up else match)
    none = F.array().cast("array<struct<start:bigint,order:int,end:bigint,kind:string>>")
    return texts.join(chosen, F.col("doc_id").eqNullSafe(F.col("candidate")), "left").select(
        "doc_id", F.array_sort(F.concat(*(F.coalesce(f, none) for f in found))).alias("secrets")
    )


def _listed(secrets: Column) -> Column:
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scanned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the base kinds, and the spans of all kinds.

    A span is written ``kind:start:end``; spans are joined by commas.
    """
    found = find_secrets(corpus_table(spark, folder, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["order"] < len(BASE_RULES))
    return found.select(
        "doc_id", *(count(r.kind) for r in BASE_RULES), F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans")
    )
