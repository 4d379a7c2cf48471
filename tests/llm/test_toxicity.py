"""Disguised spelling is undone, and held-out documents are told apart."""

import zlib

import pytest
from pyspark.sql import functions as F

from dukaflow.llm import toxicity

#: Made up for the test.
CLEAN = "the quiet river ran past an old stone mill and a garden of roses while people talked about bread"
RUDE = ["idiot", "moron", "loser"]
DISGUISED = ["1d10t", "m o r o n", "looooser"]


@pytest.fixture(scope="module")
def corpus(spark):
    words = CLEAN.split()
    rows, labels = [], []
    for n in range(400):
        text = " ".join(words[(n * k + k) % len(words)] for k in range(3, 20))
        if n % 4 == 0:
            text += f" {RUDE[n // 4 % 3]}"
        rows.append((n, text, "x"))
        labels.append((n, 1, int(n % 4 == 0)))
    return (
        spark.createDataFrame(rows, "doc_id long, text string, label string"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
    )


@pytest.fixture(scope="module")
def model(corpus):
    docs, labels = corpus
    return toxicity.fit(docs, labels.filter(~toxicity.held_out()))


def test_disguises_are_undone(model):
    restorer = toxicity.Restorer(model.characters)
    for disguised, plain in zip(DISGUISED, RUDE, strict=True):
        assert restorer.restore(f"old {disguised.upper()} mill") == f"old {plain} mill"
    assert restorer.restore("Moron!! 12 roses, 555-123") == "moron!! 12 roses, 555-123"


def test_spaced_words_in_a_row(spark, model):
    restorer = toxicity.Restorer(model.characters, model.words)
    texts = {"a m o r o n": "a moron", "a.1.d.i.o.t": "a idiot", "i d i o t l o s e r": "idiot loser", "l o s e r": "loser"}
    for spaced, plain in texts.items():
        assert restorer.restore(f"old {spaced} mill") == f"old {plain} mill"
    docs = spark.createDataFrame([(n, f"{CLEAN} {t}") for n, t in enumerate(texts)], "doc_id long, text string")
    assert toxicity.with_toxicity(docs, model).filter("toxicity >= 0.5").count() == len(texts)


def test_held_out_documents_are_told_apart(corpus, model):
    docs, _ = corpus
    rows = toxicity.with_toxicity(docs.filter(toxicity.held_out()), model).collect()
    assert len(rows) == sum(zlib.crc32(str(n).encode()) % 5 == 0 for n in range(400))
    assert all((r.toxicity >= 0.5) == (r.doc_id % 4 == 0) for r in rows)


def test_odd_rows(spark, model):
    odd = [(None, None), (1, ""), (1, ""), (2, "x" * 60_000), (3, f"{CLEAN} {DISGUISED[0]}")]
    rows = toxicity.with_toxicity(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()
    assert [r.toxicity >= 0.5 for r in rows] == [False, False, False, False, True]


def test_without_labels_or_text(spark, corpus):
    docs, labels = corpus
    none = toxicity.fit(docs.limit(0), labels.limit(0))
    assert toxicity.with_toxicity(docs, none).filter("toxicity > 0.01").count() == 0
    assert toxicity.with_toxicity(docs.limit(0), none).count() == 0


def test_every_labelled_document_is_learned_from(spark):
    ids = spark.range(10_400).orderBy(F.xxhash64("id"), "id").collect()
    toxic = {r.id for r in ids[10_000:]}
    words = CLEAN.split()
    rows = [(n, f"{words[n % 19]} {n} {'moron' if n in toxic else words[n % 7]}", int(n in toxic)) for n in range(10_400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = toxicity.with_toxicity(docs, toxicity.fit(docs.drop("toxic"), docs.select("doc_id", "toxic")))
    assert found.filter((F.col("toxicity") >= 0.5) != (F.col("toxic") == 1)).count() == 0


def test_words_read_passage_by_passage_are_those_of_the_restored_text(model):
    restorer = toxicity.Restorer(model.characters, model.words)
    read = restorer.reader()
    for text in ("", f"{CLEAN} m o r o n, 1d10t!! looooser_x", "_a1b c$$$ 12ab| a@b.com ÉÉÉté x__y0u"):
        assert read(text) == set(toxicity.WORD.findall(restorer.restore(text)))


def test_features_are_made_without_python(spark):
    texts = ["", "a été old oldest river", "𐐀bcdef x"]
    rows = spark.createDataFrame([(t,) for t in texts], "words string").select("words", toxicity.features_of("words").alias("found"))
    assert "EvalPython" not in rows._jdf.queryExecution().toString()
    assert {r.words: set(r.found) for r in rows.collect()} == {t: toxicity.features(t.split()) for t in texts}
