"""Planted benchmark passages are found, also with words changed; other texts are left alone."""

import random
from itertools import combinations

from dukaflow.llm import decontamination as dc

rng = random.Random(5)
#: Made up for the test.
VOCABULARY = [f"w{n}" for n in range(2_000)]
ITEMS = [" ".join(rng.choices(VOCABULARY, k=k)) for k in (14, 30, 60, 30)]


def text(k):
    return " ".join(rng.choices(VOCABULARY, k=k))


def changed(item, every):
    return " ".join("other" if n % every == every - 1 else w for n, w in enumerate(item.split()))


def test_planted_passages(spark):
    rows = [(n, text(200)) for n in range(50)]
    planted = {100: ITEMS[0], 101: changed(ITEMS[1], 8), 102: ITEMS[2][60:220], 103: ITEMS[3].upper().replace(" ", ",\n")}
    rows += [(n, f"{text(50)} {passage} {text(5_000)}") for n, passage in planted.items()]
    rows += [(104, ITEMS[1]), (104, ITEMS[1]), (105, " ".join(ITEMS[1].split()[:8])), (106, None), (107, ""), (None, ITEMS[0])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, seed string")
    items = spark.createDataFrame(
        [*((n, t, "x") for n, t in enumerate(ITEMS)), (8, "too short", "x"), (9, None, "x")],
        "item_id long, text string, doc_words string",
    )
    found = {(r.doc_id, r.item_id) for r in dc.overlaps(docs, items).collect()}
    assert found == {(100, 0), (101, 1), (102, 2), (103, 3), (104, 1), (None, 0)}
    kept = [r.doc_id for r in dc.without_benchmark(docs, items).collect()]
    assert sorted(kept, key=str) == sorted([*range(50), 105, 106, 107, None], key=str)


def test_no_passage_at_the_threshold_is_missed(spark):
    """Every way to change a fifth of 15 words, and many ways for 13 and 20 words, inside other text."""
    lengths = {0: (13, 2), 1: (15, 3), 2: (20, 4)}
    items = {n: rng.choices(VOCABULARY, k=k) for n, (k, _) in lengths.items()}
    rows, want = [], set()
    for n, (k, changes) in lengths.items():
        ways = list(combinations(range(k), changes))
        for places in ways if len(ways) < 1_000 else rng.sample(ways, 1_000):
            passage = ["other" if i in places else w for i, w in enumerate(items[n])]
            assert sum(map(str.__eq__, passage, items[n])) >= dc.SIMILARITY * k
            want.add((len(rows), n))
            rows.append((len(rows), f"{text(12)} {' '.join(passage)} {text(12)}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in dc.overlaps(docs, benchmark).collect()} == want


def test_in_blocks(spark, monkeypatch):
    docs = spark.createDataFrame([(n, t) for n, t in enumerate(ITEMS)], "doc_id long, text string")
    whole = dc.overlaps(docs, docs.withColumnRenamed("doc_id", "item_id")).collect()
    monkeypatch.setattr(dc, "BLOCK", 40)
    parts = dc.overlaps(docs, docs.withColumnRenamed("doc_id", "item_id")).collect()
    assert sorted(whole) == sorted(parts) and len(whole) == len(ITEMS)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, ITEMS[0])], "item_id long, text string")
    assert dc.overlaps(docs, items).count() == 0
    assert dc.overlaps(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0
