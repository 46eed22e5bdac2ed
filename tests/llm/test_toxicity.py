"""The classifier chain on texts and labels made up for the test."""

import random

import numpy as np
from pyspark.sql import functions as F

from climstar.llm.toxicity import drop_toxic, fit_chain, score_documents, train
from tests.conftest import data_dir

LABELS = "doc_id long, rude int, toxic int"


def made_rows(n):
    """Documents with invented insults; every rude word makes them toxic."""
    rng = random.Random(6)
    plain = [a + b for a in "klmnoprstv" for b in ("ab", "et", "ul", "im", "oss", "an")]
    docs, labels = [], []
    for i in range(n):
        words, rude = rng.choices(plain, k=40), rng.random() < 0.3
        if rude:
            words[rng.randrange(40)] = rng.choice(["Blarg!", "snorf", "GRUMPF,"])
        docs.append((i, " ".join(words), "x"))
        labels.append((i, int(rude), int(rude)))
    return docs, labels


def test_held_out_documents_are_told_apart(spark):
    docs, labels = made_rows(1200)
    table = spark.createDataFrame(docs, "doc_id long, text string, toxicity string")
    chain = train(table, spark.createDataFrame(labels[:600], LABELS), ["rude", "toxic"])
    assert {"blarg", "snorf", "grumpf"} <= set(chain.words)
    found = {r.doc_id: r.toxicity.p1 >= 0.5
             for r in score_documents(table, chain).collect()}
    right = sum(found[i] == bool(toxic) for i, _, toxic in labels[600:])
    assert right >= 0.98 * 600
    left = {r.doc_id for r in drop_toxic(table, chain).collect()}
    assert left == {i for i, toxic in found.items() if not toxic}


def test_held_out_documents_of_all_languages(spark):
    source = data_dir("sf0.1")
    docs, labels = (spark.read.parquet(f"{source}/{n}.parquet") for n in ("documents", "labels"))
    unseen = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    chain = train(docs, labels.where(~unseen), ["quality", "toxic"])
    judged = docs.join(labels.where(unseen), "doc_id")
    toxic = F.col("toxicity.p1") >= 0.5
    caught, false, others = score_documents(judged, chain).agg(
        F.avg(F.when(F.col("toxic") == 1, toxic.cast("int"))),
        F.avg(F.when(F.col("toxic") == 0, toxic.cast("int"))),
        F.avg(F.when((F.col("toxic") == 1) & (F.col("lang") != "en"), toxic.cast("int")))).first()
    assert caught >= 0.9 and others >= 0.9 and false < 0.005, (caught, others, false)


def test_later_models_use_earlier_categories():
    rng = np.random.default_rng(0)
    x = rng.integers(0, 2, (2000, 3)).astype(float)
    first = x[:, 0]
    second = np.where(rng.random(2000) < 0.95, first, 1 - first)
    chain = fit_chain(x, np.column_stack([first, second]), ["a", "b"],
                      {"p": 0, "q": 1, "r": 2})
    assert len(chain.weights[1]) == len(chain.weights[0]) + 1
    right = (chain.predict(x)[:, 1] > 0.5) == second
    assert right.mean() > 0.93


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a"), (3, "b " * 99_999)],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0, None), (None, 1, 1), (9, 1, 1)], LABELS)
    chain = train(docs, labels, ["rude", "toxic"])
    assert drop_toxic(docs, chain).count() == 4
    empty = train(docs.limit(0), labels.limit(0), ["rude", "toxic"])
    assert score_documents(docs, empty).where("toxicity.p1 > 0.5").count() == 0
    assert score_documents(docs.limit(0), chain).count() == 0
