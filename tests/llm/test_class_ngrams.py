"""Scores by classes: exact counts, a proper distribution, and a likelihood that rises."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from dukaflow.llm import class_ngrams as cn

SCHEMA = "doc_id long, text string, training boolean, units string, n int"


def scored(spark, docs):
    return cn.with_scores(spark.createDataFrame([(*d, "clash", 1) for d in docs], SCHEMA).repartition(3)).collect()


def tokens_of(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]


def corpus(rng, n, first=0):
    """Made-up texts in which a word of one kind always follows one of another."""
    kinds = [[f"{k}{chr(97 + i)}{i % 7}" for i in range(40)] for k in ("da", "lo", "mu")]
    return [(first + i, " ".join(rng.choice(kinds[w % 3]) for w in range(rng.randrange(3, 40)))) for i in range(n)]


def test_base_scores_and_held_out_likelihood(spark):
    rng = random.Random(5)
    docs = [(*d, True) for d in corpus(rng, 2_500)] + [(*d, False) for d in corpus(rng, 60, 10_000)]
    docs += [(5000, None, True), (5001, "", False), (5002, "Never SEEN words\x0band da", False), (None, "DAa0 loa0", True), (5001, "", False)]
    counts = Counter()
    for _, text, training in docs:
        if training:
            counts.update(tokens_of(text))
    total, kinds = sum(counts.values()), len(counts)
    want = []
    for doc_id, text, _ in docs:
        tokens = tokens_of(text)
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (kinds + 1))) for t in tokens)
        want.append((str(doc_id), len(tokens), sum(counts[t] > 0 for t in tokens), round(base, 6)))
    rows = scored(spark, docs)
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 6)) for r in rows) == sorted(want)
    assert {r.train_tokens for r in rows} == {total}
    new = [r for r in rows if (r.doc_id or 0) >= 10_000]
    # a word's kind is known from the one before it, which is worth a factor of nearly three
    assert sum(r.score for r in new) > sum(r.base_score for r in new) + 0.35 * sum(r.n_tokens for r in new)
    assert all(r.perplexity > 1 and math.isfinite(r.score) for r in rows)


def test_rare_words_are_looked_up(spark, monkeypatch):
    rng = random.Random(6)
    docs = [(*d, i % 5 > 0) for i, d in enumerate(corpus(rng, 100))]
    monkeypatch.setattr(cn, "FREQUENT", 50)
    plain = {r.doc_id: r for r in scored(spark, docs)}
    monkeypatch.setattr(cn, "WELL_KNOWN", 100)
    for r in scored(spark, docs):
        assert r.base_score == pytest.approx(plain[r.doc_id].base_score) and r.n_known == plain[r.doc_id].n_known
        assert r.score == pytest.approx(plain[r.doc_id].score)


def test_class_transitions_add_up_to_one():
    size = np.array([4.0, 3.0, 2.0, 0.5])
    pairs = np.zeros((cn.CLASSES, cn.CLASSES))
    pairs[:3, :3] = [[0, 3, 1], [2, 1, 1], [1, 0, 1]]
    following = 10 ** cn.transitions(pairs, np.arange(4), size)
    assert np.allclose(following[:5].sum(axis=1), 1)


def test_words_of_an_ending_share_it_out(spark, monkeypatch):
    """The words of an ending and one unseen word add up to the ending."""
    monkeypatch.setattr(cn, "FREQUENT", 5)
    counts = {b"of": 90, b"loan": 7, b"an": 3, b"man": 1, b"x": 2}
    units = cn.units_of(spark.createDataFrame(list(counts.items()), "word binary, n long"), 10)
    assert units.tokens == 113 and units.kinds == 6 and set(units.endings) == {b"an", b"x"}
    for ending, unit in units.endings.items():
        assert sum(n + 0.5 for w, n in counts.items() if w.endswith(ending)) + 0.5 == pytest.approx(10 ** units.within[unit])
    assert units.size.tolist() == [10, 90, 11, 2, 0.5] and units.within[:2].tolist() == [0, 0]


def test_gains_equal_the_likelihood_of_each_move():
    rng = np.random.default_rng(1)
    n, classes = 12, np.arange(12) % 4
    counts = rng.integers(0, 9, (n, n)).astype("float64")

    def pairs_of(at, used):
        pairs = np.zeros((4, 4))
        np.add.at(pairs, (at[used][:, None], at[used][None, :]), counts[np.ix_(used, used)])
        return pairs

    def likelihood(pairs):
        return sum(cn._entropy(x).sum() * s for x, s in ((pairs, 1), (pairs.sum(axis=0), -1), (pairs.sum(axis=1), -1)))

    unit, rest = 5, np.delete(np.arange(n), 5)
    without = pairs_of(classes, rest)
    after, before = np.bincount(classes[rest], counts[unit, rest], 4), np.bincount(classes[rest], counts[rest, unit], 4)
    found = cn.gains(without, after, before, counts[unit, unit])
    want = []
    for to in range(4):
        moved = classes.copy()
        moved[unit] = to
        want.append(likelihood(pairs_of(moved, np.arange(n))))
    assert np.allclose(found - found[0], np.array(want) - want[0])


def test_without_training_texts(spark):
    assert scored(spark, []) == []
    rows = scored(spark, [(1, "some words", False), (2, None, None)])
    assert {(r.n_known, r.train_tokens, r.base_score) for r in rows} == {(0, 0, 0.0)} and all(math.isfinite(r.score) for r in rows)


@pytest.mark.parametrize("well_known", [1_000_000, 100])
def test_rare_words_are_classed_by_their_own_neighbours(spark, monkeypatch, well_known):
    """Made-up rare words of two kinds all end alike, so only their neighbours show which frequent words they go with."""
    rng = random.Random(7)
    kinds = [["left"], [f"a{i}zz" for i in range(150)], ["right"], [f"b{i}zz" for i in range(150)]]
    frequent = [["left"], ["ape", "ant"], ["right"], ["bee", "bat"]]
    texts = [" ".join(rng.choice(rng.choice((kinds, frequent))[w % 4]) for w in range(40)) for _ in range(700)]
    monkeypatch.setattr(cn, "FREQUENT", 50)
    monkeypatch.setattr(cn, "WELL_KNOWN", well_known)
    rows = scored(spark, [(i, text, i < 600) for i, text in enumerate(texts)])
    new = [r for r in rows if not r.training]
    # every other word is certain; the rest is one of two frequent words or one of 150 rare ones
    choices = sum(math.log10(300 if w.endswith("zz") else 4) for text in texts[600:] for w in text.split()[1::2])
    end = 1 - 9 * math.log10(0.9)  # a text ends after one in ten words of the second kind
    assert sum(r.score for r in new) / len(new) == pytest.approx(-choices / len(new) - end, abs=0.5)


def test_words_of_many_texts_are_grouped_at_once():
    """Texts of three, no, and two words; equal words of one text share an entry, those of different texts do not."""
    words, stands = cn._by_word([b"b", b"a", b"b", b"b", b"c"], np.array([1, 4, 6, 0, 9]), np.array([3, 0, 2]))
    found = [dict(zip(w, (np.frombuffer(s, "<i4").tolist() for s in at), strict=True)) for w, at in zip(words.to_pylist(), stands.to_pylist(), strict=True)]
    assert found == [{b"a": [4], b"b": [1, 6]}, {}, {b"b": [0], b"c": [9]}]
    for part, want in ((stands, [1, 6, 4, 0, 9]), (stands[2:], [0, 9]), (stands[1:2], [])):
        at, times = cn._joined(part.flatten())
        assert at.tolist() == want and times.sum() == len(want)
