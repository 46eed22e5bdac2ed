"""Language of texts by cross-parsing.

A suffix automaton of sample texts knows every string that occurs in them. A new
text is cut, from left to right, into the longest phrases that the samples of a
language hold. The better the language fits, the longer they are, so the language
that needs the fewest phrases wins. Their number times the bits that name a place in
the samples, per byte of text, estimates the cross-entropy; that makes languages with
unequal samples comparable.

Texts are lower-cased and parsed as UTF-8 bytes, everything but letters as one kind
of byte. They are parsed in windows of ``WINDOW`` bytes, all of which move through the
automata at the same time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climstar.llm.storage import table

WINDOW = 512
#: Kinds of bytes told apart: other bytes, none (behind a window's end), and the rest.
KINDS, OTHER, NONE = 64, 0, 1
#: Bytes of text that a task parses at once.
SLICE = 1 << 22
UNKNOWN = "und"
HAS_LETTERS = r"text RLIKE '\\p{L}'"
BLANK = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def plain_bytes(text: str) -> bytes:
    return text.lower().encode(errors="replace").translate(BLANK)


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """The steps from each state by the next byte; state 0 is the start."""
    steps, links, longest = [{}], [-1], [0]
    last = 0
    for byte in text:
        new, at = len(steps), last
        steps.append({})
        links.append(0)
        longest.append(longest[last] + 1)
        while at >= 0 and byte not in steps[at]:
            steps[at][byte] = new
            at = links[at]
        if at >= 0:
            to = steps[at][byte]
            if longest[to] == longest[at] + 1:
                links[new] = to
            else:
                copy = len(steps)
                steps.append(dict(steps[to]))
                links.append(links[to])
                longest.append(longest[at] + 1)
                while at >= 0 and steps[at].get(byte) == to:
                    steps[at][byte] = copy
                    at = links[at]
                links[to] = links[new] = copy
        last = new
    return steps


@dataclass
class Parser:
    """Counts the phrases of texts against the samples of all languages.

    ``steps[state + kind]`` is the next state, or ``~state`` where a phrase ends and
    the next begins with this byte. States are numbered in steps of ``KINDS``.
    """

    languages: list[str]
    kinds: np.ndarray
    steps: np.ndarray
    starts: np.ndarray
    bits: np.ndarray

    @classmethod
    def fit(cls, samples: dict[str, bytes]) -> Parser:
        """Samples in order of preference, should languages fit equally well."""
        common = Counter()
        for text in samples.values():
            common.update({b: n / len(text) for b, n in Counter(text).items()})
        kinds = np.full(256, OTHER, np.uint8)
        for kind, (byte, _) in enumerate(common.most_common(KINDS - 2), NONE + 1):
            kinds[byte] = kind
        tables, starts, base = [], [], 0
        for text in samples.values():
            states = suffix_automaton(kinds[np.frombuffer(text, np.uint8)].tobytes())
            # The last state is behind a byte that no sample holds, a phrase by itself.
            rows = np.empty((len(states) + 1, KINDS), np.int32)
            again = np.full(KINDS, base + len(states) * KINDS, np.int32)
            for kind, to in states[0].items():
                again[kind] = base + to * KINDS
            rows[:] = ~again
            rows[0] = again
            for i, steps in enumerate(states):
                rows[i, list(steps)] = [base + to * KINDS for to in steps.values()]
            rows[:, NONE] = base + np.arange(len(rows)) * KINDS
            tables.append(rows.ravel())
            starts.append(base)
            base += rows.size
        return cls(list(samples), kinds, np.concatenate(tables), np.array(starts, np.int32),
                   np.log2([len(text) + 1 for text in samples.values()]))

    def phrases(self, texts: list[bytes]) -> np.ndarray:
        """The number of phrases of each text (rows) by language (columns)."""
        windows = [max(1, -(-len(t) // WINDOW)) for t in texts]
        padded = b"".join([self.kinds[np.frombuffer(t, np.uint8)].tobytes()
                           .ljust(n * WINDOW, bytes([NONE])) for t, n in zip(texts, windows)])
        columns = np.ascontiguousarray(
            np.frombuffer(padded, np.uint8).reshape(-1, WINDOW).T).astype(np.int32)
        states = np.repeat(self.starts[:, None], columns.shape[1], axis=1)
        ended = np.ones(states.shape, np.int32)
        for column in columns:
            states += column
            states = self.steps.take(states)
            new = states >> 31
            ended -= new
            states ^= new
        firsts = np.cumsum([0, *windows[:-1]])
        return np.add.reduceat(ended, firsts, axis=1).T

    def classify(self, texts: list[str]) -> Iterator[tuple[str, float]]:
        """The language of each text, and by which share the next one needs more."""
        plain = [plain_bytes(t) for t in texts]
        for text, costs in zip(texts, self.phrases(plain) * self.bits):
            if not any(map(str.isalpha, text)):
                yield UNKNOWN, 0.0
                continue
            best = int(costs.argmin())
            others = np.delete(costs, best)
            yield self.languages[best], float(1 - costs[best] / others.min()) if len(others) else 1.0


def sample_texts(labelled: DataFrame, id_col: str, text_col: str, lang_col: str,
                 texts: int = 256, excerpt: int = 128) -> dict[str, bytes]:
    """Excerpts of labelled texts by language, the most frequent one first.

    Of each language up to ``texts`` texts are drawn by a hash, and of each text
    ``excerpt`` characters from a place that the hash picks as well. Copies are used
    once, and texts without letters or language not at all. The two sizes bound the
    sample of a language, which is all that passes through the driver.
    """
    known = labelled.select(
        labelled[lang_col].alias("lang"), F.xxhash64(id_col, text_col).alias("draw"),
        labelled[text_col].alias("text")).where("lang IS NOT NULL").where(HAS_LETTERS)
    sizes = known.groupBy("lang").agg(F.count("*").alias("n")).collect()
    places = F.greatest(F.length("text") - excerpt, F.lit(0)) + 1
    drawn = known.select("lang", "draw", F.substr(
        "text", F.pmod("draw", places).cast("int") + 1, F.lit(excerpt)).alias("text"))
    in_turn = Window.partitionBy("lang").orderBy("draw", "text")
    parts: dict[str, set[str]] = {}
    for row in drawn.withColumn("n", F.row_number().over(in_turn)).where(
            F.col("n") <= texts).collect():
        parts.setdefault(row.lang, set()).add(row.text)
    return {r.lang: plain_bytes(" ".join(sorted(parts[r.lang])))
            for r in sorted(sizes, key=lambda r: (-r.n, r.lang))}


def identify_languages(docs: DataFrame, parser: Parser | None,
                       text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, which replace columns so named.

    The score is the share of phrases that the language saves beside the next best
    one, 0 to 1. Texts that are null or have no letter are ``und`` with score 0, and
    so are all texts without a parser. An empty table gives no rows.
    """
    names = [c for c in docs.columns if c not in ("lang_pred", "score")]
    schema = docs.select(*names).schema.add("lang_pred", "string").add("score", "double")
    shared = docs.sparkSession.sparkContext.broadcast(parser)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch["_text"].to_pylist()]
            found: list[tuple[str, float]] = []
            while len(found) < len(texts):
                start = stop = len(found)
                size = 0
                while stop < len(texts) and (size < SLICE or stop == start):
                    size += len(texts[stop])
                    stop += 1
                found += (shared.value.classify(texts[start:stop]) if shared.value
                          else [(UNKNOWN, 0.0)] * (stop - start))
            langs, scores = zip(*found) if found else ((), ())
            yield (batch.drop_columns("_text")
                   .append_column("lang_pred", pa.array(langs, pa.string()))
                   .append_column("score", pa.array(scores, pa.float64())))

    return docs.select(*names, docs[text_col].alias("_text")).mapInArrow(identify, schema)


def held_out(id_col: Column) -> Column:
    """A fifth of all rows, told by the checksum of their id."""
    return F.crc32(id_col.cast("string").cast("binary")) % 5 == 0


def identify_languages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learnt from those that aren't held out."""
    docs = table(spark, source_dir, "documents")
    samples = sample_texts(docs.where(~held_out(docs.doc_id)), "doc_id", "text", "lang")
    named = identify_languages(docs.select("doc_id", "text"),
                               Parser.fit(samples) if samples else None)
    return named.select("doc_id", held_out(named.doc_id).alias("held_out"), "lang_pred", "score")
