"""Fingerprint likeness follows edits, whatever the length of a text."""

import random
from itertools import combinations

from dukaflow.llm import edit_fingerprints as ef

rng = random.Random(2)
#: Made up for the test.
WORDS = ["river", "stone", "a", "mill", "bread", "of", "garden", "the", "people", "talk", "éa", "über"]


def text(k):
    return " ".join(rng.choices(WORDS, k=k))


def edited(value, edits):
    value = list(value)
    for _ in range(edits):
        at = rng.randrange(len(value))
        value[at : at + rng.choice([0, 1])] = rng.choice(["", "x", "yz"])
    return "".join(value)


def test_likeness_follows_edits():
    for k in (30, 300, 3_000):
        base = [text(k) for _ in range(20)]
        few = [ef.likeness(ef.fingerprint(t), ef.fingerprint(edited(t, k // 30))) for t in base]
        many = [ef.likeness(ef.fingerprint(t), ef.fingerprint(edited(t, k // 6))) for t in base]
        other = [ef.likeness(ef.fingerprint(a), ef.fingerprint(b)) for a, b in zip(base, base[1:], strict=False)]
        assert sum(few) / 20 > max(0.7, sum(many) / 20)
        assert sum(many) / 20 > 2 * sum(other) / 19
        assert max(other) < 0.4 and ef.likeness(ef.fingerprint(base[0]), ef.fingerprint(str(base[0]))) == 1


def test_odd_texts():
    empty, long = ef.fingerprint(""), ef.fingerprint("x" * 200_000)
    assert ef.likeness(empty, empty) == 1 and ef.likeness(empty, long) == 0
    assert len({len(f) for f in (empty, long, ef.fingerprint("🙂"))}) == 1


def test_near_fingerprints_share_a_band(spark):
    """Pairs of fingerprints, made up for the test, that are just alike enough."""
    rows, pairs = [], 200
    for n in range(pairs):
        own = rng.choices("123456789abcdef", k=ef.SAMPLES)
        other = list(own)
        for at in rng.sample(range(ef.SAMPLES), 25):
            other[at] = "1" if other[at] != "1" else "2"
        rows += [(2 * n, "".join(own)), (2 * n + 1, "".join(other))]
    found = ef.near_classes(spark.createDataFrame(rows, "doc_id long, fingerprint string")).collect()
    assert sum(r.class_id == r.doc_id - 1 for r in found) >= 0.97 * pairs


def test_pieces_of_long_texts_fit_together(monkeypatch):
    texts = [text(300), "x" * 5_000, "ab"]
    whole = [ef.fingerprint(t) for t in texts]
    monkeypatch.setattr(ef, "PIECE", 100)
    assert [ef.fingerprint(t) for t in texts] == whole


def test_near_classes(spark):
    base = [text(400) for _ in range(6)]
    texts = {n * 10 + k: edited(t, k * 2) if k else t for n, t in enumerate(base) for k in range(6)}
    marks = {n: ef.fingerprint(t) for n, t in texts.items()}
    want = {n: n for n in texts}
    for a, b in combinations(texts, 2):
        if ef.likeness(marks[a], marks[b]) >= ef.LIKENESS:
            low, high = sorted((want[a], want[b]))
            want = {n: low if c == high else c for n, c in want.items()}
    rows = [*texts.items(), (0, texts[0]), (99, None), (98, ""), (None, "")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, node string")
    found = {r.doc_id: r.class_id for r in ef.near_classes(ef.with_fingerprint(docs)).collect()}
    assert found == want | {98: 98, 99: 98} and len(set(want.values())) < len(texts) / 2
    assert ef.near_classes(ef.with_fingerprint(docs.limit(0))).count() == 0
