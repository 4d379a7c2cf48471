"""Token ids against the tokenizers library, and the round trip back to text."""

import gc
import hashlib
import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

import corpus_pipeline
from dukaflow.llm import bpe

#: Made up for the test.
TEXTS = [
    "",
    None,
    " ",
    "Hello world, it's 12 o'clock!\n\n  Zu Öl é",
    "a<|endoftext|>b <|endoftext|>",
    "x" * 5000,
    "tab\tand\x00null 🙂🙂 日本語 \r\n",
    "same",
    "same",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def both(path):
    with open(path, encoding="utf-8") as file:
        return bpe.ByteBpe(file.read()), Tokenizer.from_file(path)


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.characters(codec="utf-8", exclude_categories=["Cn", "Cs"], max_codepoint=0xFFFF), max_size=60))
def test_ids_equal_the_library(both, text):
    own, library = both
    ids = memoryview(own.encode(text)).cast("i").tolist()
    assert ids == library.encode(text, add_special_tokens=False).ids
    assert own.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_documents_keep_rows_and_round_trip(spark, path, both):
    docs = spark.createDataFrame([(n, t, "x") for n, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    rows = {r.doc_id: r for r in bpe.token_digests(docs, path).collect()}
    assert len(rows) == len(TEXTS)
    for n, text in enumerate(TEXTS):
        ids = both[1].encode(text or "", add_special_tokens=False).ids
        assert rows[n].n_tokens == len(ids)
        assert rows[n].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert rows[n].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_cut_characters_decode_to_replacement_marks(both):
    own, library = both
    ids = library.encode("é🙂", add_special_tokens=False).ids
    for cut in range(len(ids)):
        assert own.decode(ids[cut:]) == library.decode(ids[cut:], skip_special_tokens=False)


def test_empty_table(spark, path):
    assert bpe.token_digests(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0


def test_workers_hold_no_tokenizer_after_their_task(spark, path):
    docs = spark.createDataFrame([(n, f"text {n}") for n in range(8)], "doc_id long, text string").repartition(4)
    assert len(bpe.token_digests(docs, path).collect()) == 8

    def held(batches):
        for _ in batches:
            yield pa.record_batch({"n": [sum(isinstance(x, bpe.ByteBpe) for x in gc.get_objects())]})

    assert [r.n for r in spark.range(64, numPartitions=16).mapInArrow(held, "n long").filter("n > 0").collect()] == []


def test_a_task_of_the_pipeline_needs_one_python_worker(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    encoded = corpus_pipeline.encode(spark, docs, "")
    assert encoded._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert all(r.round_trip for r in encoded.collect())
