"""Toxicity by a classifier chain over words and their beginnings.

The judged categories are predicted one after the other: the linear model of
each also sees the probabilities of the categories before it. For training,
those come from models that have not seen the row (out of fold), so that a
later model learns how far an earlier one can be trusted. The models look at
the words that tell most about any category, counted by Spark over the
labelled rows. Beginnings of words, marked by a star, carry over to forms of a
word that no labelled row holds. Parts that are repeated count apart from those
met once, which may be there by chance.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from climstar.llm.storage import stored, table

WORD = re.compile(r"[^\W\d_]+")

#: Letters of the beginnings that count beside a whole word.
BEGINNINGS = range(3, 8)


def telling_parts(text: str) -> set[str]:
    """The distinct words of a text and what longer ones begin with.

    A part that occurs more than once is there a second time, marked by a plus.
    """
    words = Counter(WORD.findall(text.lower()))
    parts = Counter(words)
    for word, times in words.items():
        for n in BEGINNINGS:
            if n < len(word):
                parts[word[:n] + "*"] += times
    return set(parts) | {part + "+" for part, times in parts.items() if times > 1}


@F.arrow_udf(ArrayType(StringType()))
def distinct_parts(texts: pa.Array) -> pa.Array:
    return pa.array([sorted(telling_parts(t.as_py())) for t in texts],
                    pa.list_(pa.string()))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_linear(x: np.ndarray, y: np.ndarray, penalty: float = 1.0,
               steps: int = 12) -> np.ndarray:
    """Logistic regression by Newton's method; the last weight is the bias.

    Without rows the answer is always no.
    """
    x = np.column_stack([x, np.ones(len(x))])
    weights, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    if not len(x):
        weights[-1] = -30
        return weights
    for _ in range(steps):
        p = sigmoid(x @ weights)
        slope = x.T @ (p - y) + ridge * weights
        bend = (x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(ridge)
        change = np.linalg.solve(bend, slope)
        weights -= change
        if np.abs(change).max() < 1e-4:
            break
    return weights


@dataclass
class ClassifierChain:
    """A linear model per category, over words and earlier categories."""

    categories: list[str]
    words: dict[str, int]
    weights: list[np.ndarray]

    def predict(self, x: np.ndarray) -> np.ndarray:
        for weights in self.weights:
            x = np.column_stack([x, sigmoid(x @ weights[:-1] + weights[-1])])
        return x[:, len(self.words):]

    def features(self, texts: Sequence[str]) -> np.ndarray:
        x = np.zeros((len(texts), len(self.words)))
        for row, text in zip(x, texts):
            for word in self.words.keys() & telling_parts(text):
                row[self.words[word]] = 1
        return x


def fit_chain(x: np.ndarray, labels: np.ndarray, categories: list[str],
              words: dict[str, int], folds: int = 5) -> ClassifierChain:
    """Fit the chain; ``labels`` has a column per category, NaN if unjudged."""
    fold, weights = np.arange(len(x)) % folds, []
    for y in labels.T:
        known = ~np.isnan(y)
        weights.append(fit_linear(x[known], y[known]))
        unseen = np.zeros(len(x))
        for k in range(folds):
            rest = fit_linear(x[known & (fold != k)], y[known & (fold != k)])
            unseen[fold == k] = sigmoid(x[fold == k] @ rest[:-1] + rest[-1])
        x = np.column_stack([x, unseen])
    return ClassifierChain(categories, words, weights)


def telling_words(rows: DataFrame, categories: list[str], size: int,
                  least_share: float = 0.0005, least_strength: float = 5.0) -> list[str]:
    """The words whose presence departs most from any category's base rate.

    Strength is in standard deviations. Rare words are left out: among very
    many of them, some always seem to tell something.
    """
    rates = rows.agg(F.count("*").alias("n"),
                     *[F.avg(c).alias(c) for c in categories]).first()
    least_rows = max(5, least_share * rates["n"])
    counts = rows.select(F.explode("words").alias("word"), *categories) \
        .groupBy("word").agg(F.count("*").alias("n"),
                             *[F.sum(c).alias(c) for c in categories])
    strength = [F.abs(F.col(c) - F.col("n") * F.lit(p))
                / F.sqrt(F.col("n") * F.lit(max(p * (1 - p), 1e-6)))
                for c, p in zip(categories, (rates[c] or 0.0 for c in categories))]
    best = counts.where(F.col("n") >= least_rows).withColumn(
        "strength", F.greatest(*strength, F.lit(0.0))).where(
        F.col("strength") >= least_strength)
    return [r.word for r in best.orderBy(F.desc("strength"), "word").limit(size).collect()]


def train(docs: DataFrame, labels: DataFrame, categories: list[str],
          id_col: str = "doc_id", text_col: str = "text", sample_rows: int = 20_000,
          vocabulary: int = 256) -> ClassifierChain:
    """Fit a chain on about ``sample_rows`` labelled rows at most.

    ``labels`` has a 0/1 column for each category, in the order in which they
    are predicted; nulls are unjudged. The sample is taken by a hash of the
    id, so the same rows give the same model. A category without judged rows
    has a probability of about 0 everywhere.
    """
    judged = labels.where(F.col(id_col).isNotNull())
    share = min(1.0, sample_rows / max(1, judged.count()))
    sample = judged.where(
        F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) < int(share * (1 << 20))).select(
        F.col(id_col).alias("id"), *[F.col(c).cast("double").alias(f"y{i}")
                                     for i, c in enumerate(categories)])
    targets = [f"y{i}" for i in range(len(categories))]
    # The sample is bounded by sample_rows, whatever the size of the tables.
    rows = stored(
        docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit(""))
                    .alias("text")).join(F.broadcast(sample), "id")
        .select("id", distinct_parts("text").alias("words"), *targets)
        .dropDuplicates(["words", *targets]), "labelled-words")
    words = {w: i for i, w in enumerate(telling_words(rows, targets, vocabulary))}
    known = F.array(*map(F.lit, words)) if words else F.array().cast("array<string>")
    seen = rows.select("id", F.array_intersect("words", known).alias("words"),
                       *targets).orderBy("id").toPandas()
    x = np.zeros((len(seen), len(words)))
    for row, present in zip(x, seen["words"]):
        row[[words[w] for w in present]] = 1
    return fit_chain(x, seen[targets].to_numpy(float), categories, words)


def probabilities(text: Column, chain: ClassifierChain) -> Column:
    """A struct with the probability of each category."""
    fields = pa.struct([(f"p{i}", pa.float64()) for i in range(len(chain.categories))])

    @F.arrow_udf(f"struct<{', '.join(f'p{i}: double' for i in range(len(fields)))}>")
    def score(texts: pa.Array) -> pa.Array:
        parts = [np.zeros((0, len(fields)))]
        for i in range(0, len(texts), 1024):
            block = texts.slice(i, 1024).to_pylist()
            parts.append(chain.predict(chain.features(block)))
        scores = np.concatenate(parts)
        return pa.StructArray.from_arrays([pa.array(c) for c in scores.T], fields=list(fields))

    return score(F.coalesce(text, F.lit("")))


def score_documents(docs: DataFrame, chain: ClassifierChain,
                    text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``, the probabilities of all categories.

    A null or empty text is scored by the model without any word. An input
    column of that name is replaced.
    """
    return docs.withColumn("toxicity", probabilities(docs[text_col], chain))


def drop_toxic(docs: DataFrame, chain: ClassifierChain, text_col: str = "text",
               threshold: float = 0.5) -> DataFrame:
    """``docs`` without rows whose last category reaches ``threshold``."""
    last = f"p{len(chain.categories) - 1}"
    return docs.where(probabilities(docs[text_col], chain)[last] < threshold)


def corpus_chain(spark: SparkSession, source_dir: str) -> ClassifierChain:
    """The chain over the labels of a source folder: quality, then toxicity."""
    return train(table(spark, source_dir, "documents"),
                 table(spark, source_dir, "labels"), ["quality", "toxic"])


def toxicity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's probabilities and whether it counts as toxic."""
    chain = corpus_chain(spark, source_dir)
    scored = score_documents(
        table(spark, source_dir, "documents").select("doc_id", "text"), chain)
    return scored.select("doc_id", F.col("toxicity.p0").alias("quality"),
                         F.col("toxicity.p1").alias("toxicity"),
                         (F.col("toxicity.p1") >= 0.5).alias("toxic"))
