"""Near-duplicate classes against a comparison of all pairs."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from dukaflow.llm import buckets, components, near_dedup

rng = random.Random(3)
#: Made up for the test.
VOCABULARY = [f"w{n}" for n in range(3_000)]


def edited(words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = rng.choice(VOCABULARY)
    return words


@pytest.fixture(scope="module")
def texts():
    texts = {}
    for group in range(12):
        base = rng.choices(VOCABULARY, k=rng.choice([60, 150, 400]))
        for n in range(rng.choice([1, 2, 6, 40])):
            texts[len(texts)] = " ".join(edited(base, n % 4))
            base = edited(base, 1) if group % 3 == 0 else base  # a chain of small changes
    shared = rng.choices(VOCABULARY, k=60)
    for _ in range(60):
        texts[len(texts)] = " ".join(shared + rng.choices(VOCABULARY, k=80))
    texts[len(texts)] = texts[3].upper().replace(" ", ", ")
    return texts


def roots(nodes, links):
    up = {n: n for n in nodes}

    def root(n):
        while up[n] != n:
            n = up[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        up[b] = a
    return {n: root(n) for n in nodes}


def similarity(a, b):
    """Weighted Jaccard similarity, written plainly."""
    a, b = (dict(zip(*(x.tolist() for x in side), strict=True)) for side in (a, b))
    return sum(min(a[k], b[k]) for k in a.keys() & b.keys()) / sum(max(a.get(k, 0), b.get(k, 0)) for k in a.keys() | b.keys())


def test_classes_equal_all_pairs(spark, texts):
    docs = spark.createDataFrame([(n, t, 0) for n, t in texts.items()], "doc_id long, text string, bucket int")
    sampler = near_dedup.Sampler(near_dedup.word_weights(docs))
    shingles = {n: sampler.shingles(near_dedup.words_of(t)) for n, t in texts.items()}
    similar = {(a, b): similarity(shingles[a], shingles[b]) for a, b in combinations(texts, 2)}
    want = roots(texts, [pair for pair, s in similar.items() if s >= near_dedup.SIMILARITY])
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(docs).collect()}
    assert got == want
    kept = sorted(r.doc_id for r in near_dedup.without_near_duplicates(docs).collect())
    assert kept == sorted(set(want.values()))


def test_classes_across_blocks(spark, texts, monkeypatch):
    """Small blocks change nothing, whether nodes or long texts fill them."""
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    whole = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(docs).collect()}
    for limit, value in ("BLOCK_NODES", 7), ("BLOCK_SIZE", 900):
        with monkeypatch.context() as patched:
            patched.setattr(buckets, limit, value)
            assert {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(docs).collect()} == whole


def test_words_are_runs_of_letters_and_digits():
    text = "Über-lange Wörter_1, l'été; ab ba 東京 x² \u0130 AB " + "y" * 3_000 + " \U0001f600 ab"
    words = re.findall(r"\w+", text.lower())
    hashed = near_dedup.words_of(text).tolist()
    assert len(hashed) == len(words) and len(set(hashed)) == len(set(words))
    assert len(set(zip(words, hashed, strict=True))) == len(set(words))
    assert not len(near_dedup.words_of(None)) and not len(near_dedup.words_of(" ,; "))


def hashed(words):
    return near_dedup.words_of(" ".join(words))


def test_drawn_shares_follow_the_similarity():
    sampler = near_dedup.Sampler((np.empty(0, "uint64"), np.empty(0)))
    base, draws, bands = rng.choices(VOCABULARY, k=300), 0, near_dedup.BANDS
    likeness, trials = 0.0, 60
    for _ in range(trials):
        other = edited(base, 8)
        likeness += similarity(sampler.shingles(hashed(base)), sampler.shingles(hashed(other))) ** near_dedup.ROWS / trials
        draws += (sampler.bands(hashed(base)) == sampler.bands(hashed(other))).sum()
    assert abs(draws / (trials * bands) - likeness) < 0.08


def test_few_pairs_at_the_threshold_share_no_band():
    assert (1 - near_dedup.SIMILARITY**near_dedup.ROWS) ** near_dedup.BANDS < 0.002


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "two words"), (4, "Two, words"), (5, "x " * 30_000), (5, "x " * 30_000), (None, "two words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r.doc_id, r.class_id) for r in near_dedup.near_duplicate_classes(docs).collect() if r.doc_id is not None]
    assert sorted(got)[:2] == [(1, 1), (2, 1)] and sorted(got)[4:] == [(5, 5), (5, 5)]
    assert len({c for d, c in got if d in (3, 4)}) == 1
    kept = near_dedup.without_near_duplicates(docs)
    assert kept.filter("doc_id IS NULL").count() == 1 and kept.filter("doc_id = 5").count() == 1
    assert near_dedup.near_duplicate_classes(docs.limit(0)).count() == 0


def test_components(spark):
    edges = [(n, n + 1) for n in range(0, 40)] + [(100, n) for n in range(101, 160)] + [(7, 7), (3, 2), (200, 150)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long"))
    nodes = {n for e in edges for n in e}
    assert {r.node: r.component for r in found.collect()} == roots(nodes, edges)
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_texts_are_filtered_before_the_join(spark, monkeypatch):
    """Texts that share no band are dropped where they are read: no join with the wanted ids comes before that filter."""
    seen = []

    def links(members, items, *rest):
        seen.append(items._jdf.queryExecution().optimizedPlan().toString())
        return buckets.bucket_links(members, items, *rest)

    monkeypatch.setattr(near_dedup, "bucket_links", links)
    docs = [(i, f"made up text number {i // 2} for {i // 2} readers of the paper {i // 2}") for i in range(20)]
    near_dedup.near_duplicate_classes(spark.createDataFrame(docs, "doc_id long, text string"))
    (plan,) = seen
    lines = plan.splitlines()
    wanted = next(at for at, line in enumerate(lines) if "Join" in line)
    marked = next(at for at, line in enumerate(lines) if "getbit" in line or "bit_get" in line)
    assert wanted < marked, plan  # what is further down is done first
