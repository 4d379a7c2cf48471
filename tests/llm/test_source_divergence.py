"""The audit against a plain count of every term in every source."""

import random
import re
from collections import Counter, defaultdict

from dukaflow.llm import source_divergence as sd
from dukaflow.llm.words import words

SCHEMA = "text string, lang string, source string, term string, n int"


def plain(docs):
    """The whole result with dictionaries, pair by pair and term by term."""
    counts, seen = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        terms = ["".join(c.lower() if c.isascii() else c for c in t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        seen[lang or ""].update(set(terms))
    rows = []
    for lang, docs_with in seen.items():
        kept = [t for t, n in docs_with.items() if n >= 10]
        groups = {s: c for (g, s), c in counts.items() if g == lang}
        groups[None] = sum(groups.values(), Counter())
        total = {s: sum(c[t] for t in kept) for s, c in groups.items()}
        p = {s: {t: 1 + 10**9 * (c[t] + 2) // (total[s] + 2 * len(kept)) for t in kept} for s, c in groups.items()}

        def apart(a, b, t, p=p):
            return (p[a][t] - p[b][t]) ** 2 // (p[a][t] + p[b][t])

        for s in groups:
            if s is None:
                continue
            pair = [(sum(apart(s, o, t) for t in kept), o) for o in groups if o not in (None, s)]
            term = [(apart(s, None, t), t) for t in kept if groups[s][t] and p[s][t] > p[None][t]]
            for part, found, top in (("pair", pair, None), ("term", term, 10)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                rows += [(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(found[:top], 1)]
    return sorted(rows)


def audited(spark, docs):
    frame = spark.createDataFrame([(*d, "clash", 1) for d in docs], SCHEMA).repartition(5)
    return sorted(map(tuple, sd.source_divergence(frame).collect()))


def test_equals_the_plain_count(spark):
    rng = random.Random(4)
    words = [f"w{'abcdefghij'[n % 10]}{'xyz'[n // 10 % 3]}{'é' * (n // 30)}" for n in range(150)]
    docs = [
        (" ".join(rng.choices(words, [1 / (1 + (n * (k + 1)) % 150) for n in range(150)], k=rng.randrange(60))), lang, f"s{k}")
        for lang in ("en", "de")
        for k in range(6)
        for _ in range(40 if k else 200)
    ]
    docs += [(None, "en", "s1"), ("", "en", "empty"), ("Wax WAX-wax 7wax_É", "en", None), ("few words", "xx", "a"), ("few", "xx", "b"), ("one", None, None)]
    docs += [docs[0]] * 20
    found = audited(spark, docs)
    assert found == plain(docs)
    assert ("xx", "a", "pair", "b", 0, 1) in found and not any(r[0] == "" for r in found)


def test_empty_table_and_long_texts(spark):
    assert audited(spark, []) == []
    pieces = list(words("Ab cdefghijklmn éÉ, x1y".encode(), sd.FOLDED, piece=7))
    assert len(pieces) > 1 and sum(pieces, []) == [b"ab", b"cdefghijklmn", "éÉ".encode(), b"x", b"y"]
