"""Cross-parsing against a plain search, and languages of held-out texts."""

import random

import pytest
from pyspark.sql import functions as F

from climstar.llm import language
from climstar.llm.language import (Parser, held_out, identify_languages, identify_languages_job,
                                   plain_bytes, sample_texts)
from tests.conftest import data_dir


def phrases(text, sample):
    """Cut ``text`` into the longest phrases found in ``sample``."""
    n = 0
    for at in range(0, len(text), language.WINDOW):
        window = text[at:at + language.WINDOW]
        while window:
            size = 1
            while size < len(window) and window[:size + 1] in sample:
                size += 1
            window, n = window[size:], n + 1
    return max(1, n)


def test_phrases_equal_a_plain_search(monkeypatch):
    monkeypatch.setattr(language, "WINDOW", 16)
    rng = random.Random(3)
    samples = {k: bytes(rng.choices(letters, k=300))
               for k, letters in (("x", b"aab "), ("y", b"abcd"))}
    texts = [b"", b"a", b"zz", *[bytes(rng.choices(b"abcd", k=rng.randint(1, 70)))
                                 for _ in range(60)]]
    got = Parser.fit(samples).phrases(texts)
    assert got.tolist() == [[phrases(t, s) for s in samples.values()] for t in texts]


def test_held_out_documents_are_told_by_language(spark):
    source = data_dir("sf0.01")
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "lang")
    found = identify_languages_job(spark, source).join(docs, "doc_id").where("held_out")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert found.count() > 150 and right >= 0.97
    assert found.where("score < 0 OR score > 1").isEmpty()


@pytest.fixture(scope="module")
def labelled(spark):
    # Made-up sentences; the last column has the name of a result.
    rows = [(i, t, lang, 7) for i, (t, lang) in enumerate(
        [("the cat sat on the mat with the hat", "en")] * 40
        + [("der Hund liegt über dem Weg und schläft", "de")] * 9
        + [(None, "en"), ("", "en"), ("12 34", "xx"), ("words", None)])]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")


def test_odd_texts(spark, labelled):
    samples = sample_texts(labelled, "doc_id", "text", "lang")
    assert list(samples) == ["en", "de"]
    assert set(samples["en"].split()) <= set(plain_bytes(labelled.first().text).split())
    texts = [None, "", "42 !?", "ÜBER dem WEG", "the mat " * 30_000, "the mat", "漢字"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in identify_languages(docs, Parser.fit(samples)).collect()}
    assert [found[i].lang_pred for i in range(6)] == ["und", "und", "und", "de", "en", "en"]
    assert found[6].lang_pred in samples and found[0].score == 0
    assert identify_languages(docs.limit(0), Parser.fit(samples)).count() == 0


def test_without_labels_all_is_unknown(spark, labelled):
    assert sample_texts(labelled.limit(0), "doc_id", "text", "lang") == {}
    named = identify_languages(labelled, None)
    assert named.columns == ["doc_id", "text", "lang", "lang_pred", "score"]
    assert {r.lang_pred for r in named.collect()} == {"und"}
    assert 0 < labelled.where(held_out(F.col("doc_id"))).count() < labelled.count()
