"""Byte-level BPE encoding by a transducer, and streaming decoding.

A sequence of tokens is what BPE makes of a text exactly if each token and
its right neighbour are what BPE makes of their own bytes. So the last token
of every prefix is known as soon as the prefix is read, and encoding runs
from left to right as a finite-state transducer: a state is the last token
given out and the bytes behind it that a later token may still cover. States
and transitions are made when first needed and then reused. A token leaves
once every way on passes through it, at most a token's length later.
"""

from __future__ import annotations

import codecs
from array import array
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climstar.llm.storage import table
from climstar.llm.vocabulary import SPLIT_PATTERN, read_ranks

START = -1
#: Texts that a task gives back at a time.
SLICE_ROWS = 256


class State(NamedTuple):
    """The bytes still open behind the last token given out.

    ``ends[i]`` is the last token of pending[:i], and ``begun`` are the places
    where a token may have begun that is not complete yet. ``ends[0]`` is only
    kept while such a token may begin there, so that more states are alike.
    """

    pending: bytes
    ends: tuple[int, ...]
    begun: tuple[int, ...]


#: Memory that a state with its steps takes, and a remembered chunk, on average.
STATE_BYTES, CHUNK_BYTES = 700, 250


class Transducer:
    """Encodes words of one vocabulary; keeps up to ``limit`` states.

    States are numbered in steps of 256, so that ``steps[state + byte]`` is the
    next state. Where tokens leave on the way, it is instead ``~i``, and
    ``leaving[i]`` holds the next state and the tokens.
    """

    def __init__(self, ranks: dict[bytes, int], limit: int = 100_000):
        self.ranks, self.limit = ranks, limit
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        self.openings = {token[:i] for token in ranks for i in range(1, len(token))}
        self.halves: dict[int, tuple[int, ...]] = {}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.states: list[State] = []
        self.numbers: dict[State, int] = {}
        self.steps: dict[int, int] = {}
        self.leaving: list[tuple[int, tuple[int, ...]]] = []
        self.number(State(b"", (START,), (0,)))

    def number(self, state: State) -> int:
        known = self.numbers.setdefault(state, len(self.states) << 8)
        if known >> 8 == len(self.states):
            self.states.append(state)
        return known

    def forget(self, here: State) -> int:
        """Drop all states but the first and the present one, also within a word."""
        first = self.states[0]
        for known in (self.states, self.numbers, self.steps, self.leaving):
            known.clear()
        if len(self.pairs) > self.limit:
            self.pairs.clear()
        self.number(first)
        return self.number(here)

    def last_merge(self, token: int) -> tuple[int, ...]:
        """The two tokens last merged into ``token``; none for a single byte.

        A token that BPE never makes of its own bytes counts as more parts.
        """
        if (known := self.halves.get(token)) is None:
            text = self.tokens[token]
            parts = [text[i:i + 1] for i in range(len(text))]
            while len(parts) > 2:
                rank, i = min((self.ranks.get(a + b, token), i)
                              for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank >= token:
                    break
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            known = self.halves[token] = tuple(
                self.ranks[p] for p in parts) if len(parts) > 1 else ()
        return known

    def follows(self, left: int, token: int) -> bool:
        """Whether BPE leaves ``token`` whole behind ``left``."""
        if (known := self.pairs.get((left, token))) is None:
            known = self.pairs[left, token] = self._follows(left, token)
        return known

    def _follows(self, left: int, token: int) -> bool:
        """Undo the merges on both sides of the border, latest first.

        One across the border must never have been due before the one undone.
        """
        if len(self.last_merge(token)) > 2:
            return False
        if left == START:
            return True
        due = len(self.ranks)
        while self.ranks.get(self.tokens[left] + self.tokens[token], due) >= due:
            before, behind = self.last_merge(left), self.last_merge(token)
            if before and (left > token or not behind):
                due, left = left, before[-1]
            elif behind:  # of equal merges the left one comes first
                due, token = token + 1, behind[0]
            else:
                return True
        return False

    def step(self, state: int, byte: int) -> int:
        """Add the way on from a state: the next one and the tokens now sure."""
        if len(self.states) > self.limit:
            state = self.forget(self.states[state >> 8])
        pending, ends, places = self.states[state >> 8]
        pending += bytes((byte,))
        begun, last = [], None
        for place in places:
            piece = pending[place:]
            if last is None and (token := self.ranks.get(piece)) is not None \
                    and self.follows(ends[place], token):
                last = token
            if piece in self.openings:
                begun.append(place)
        ends += (last,)
        # What all places have behind them in common is sure.
        sure = len(pending)
        for place in begun:
            while sure != place:
                if sure > place:
                    sure -= self.sizes[ends[sure]]
                else:
                    place -= self.sizes[ends[place]]
        begun.append(len(pending))
        behind = ends[sure:] if begun[0] == sure else (START, *ends[sure + 1:])
        to = self.number(State(pending[sure:], behind, tuple([i - sure for i in begun])))
        if sure:
            self.leaving.append((to, self.path(ends, sure)))
            to = -len(self.leaving)
        self.steps[state + byte] = to
        return to

    def path(self, ends: tuple[int, ...], end: int) -> tuple[int, ...]:
        tokens = []
        while end:
            tokens.append(ends[end])
            end -= self.sizes[ends[end]]
        return tuple(reversed(tokens))

    def encode(self, word: bytes) -> list[int]:
        if (whole := self.ranks.get(word)) is not None:
            return [whole]
        state, out, steps = 0, [], self.steps
        for byte in word:
            try:
                to = steps[state + byte]
            except KeyError:
                to = self.step(state, byte)
            if to < 0:
                to, sure = self.leaving[~to]
                out += sure
            state = to
        pending, ends, _ = self.states[state >> 8]
        out += self.path(ends, len(pending))
        return out


#: A space beside other white space, where text can't be cut before a space.
SPACE_RUN = regex.compile(r" \s|\s | $")
LONGEST_CHUNK = 40


class TextEncoder(dict):
    """Texts to ids, packed as little-endian unsigned 32-bit integers.

    No part of the split pattern reaches across a single space into the next
    word, so a text is encoded in chunks, each with its leading space. Short
    chunks are remembered; when half of the room is taken, those not met again
    since the last time are forgotten. ``memory`` bounds all tables together.
    """

    def __init__(self, ranks: dict[bytes, int], memory: int = 200 << 20):
        super().__init__()
        self.older: dict[str, bytes] = {}
        self.limit = memory // 4 // CHUNK_BYTES
        self.word = Transducer(ranks, memory // 2 // STATE_BYTES).encode
        self.split = regex.compile(SPLIT_PATTERN).findall

    def pack(self, parts: list[str]) -> bytes:
        ids = array("I")
        for part in parts:
            ids.extend(self.word(part.encode()))
        return ids.tobytes()

    def __missing__(self, chunk: str) -> bytes:
        if (packed := self.older.get(chunk)) is None:
            # Latin letters alone are one part, which saves matching the pattern.
            if chunk.isalpha() and max(chunk) < "\u0250":
                packed = array("I", self.word(b" " + chunk.encode())).tobytes()
            else:
                head, *rest = self.split(" " + chunk)
                # Behind a word may stand something else, such as a comma.
                packed = self[head[1:]] + self.pack(rest) if rest else self.pack([head])
            if len(chunk) > LONGEST_CHUNK:
                return packed
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[chunk] = packed
        return packed

    def encode(self, text: str) -> bytes:
        if SPACE_RUN.search(text):
            return self.pack(self.split(text))
        first, *chunks = text.split(" ")
        return self.pack(self.split(first)) + b"".join(map(self.__getitem__, chunks))


class StreamDecoder:
    """Ids to text, piece by piece.

    Tokens may end inside a character: the UTF-8 state machine carries the
    open bytes over to the next piece. Invalid bytes become U+FFFD.
    """

    def __init__(self, tokens: dict[int, bytes]):
        self.tokens = tokens
        self.utf8 = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids, last: bool = False) -> str:
        return self.utf8.decode(b"".join(map(self.tokens.__getitem__, ids)), last)


@lru_cache(maxsize=1)
def _coder(ranks: Broadcast) -> tuple[TextEncoder, dict[int, bytes]]:
    return TextEncoder(ranks.value), {rank: token for token, rank in ranks.value.items()}


def decode(packed: bytes, tokens: dict[int, bytes], piece: int = 4096) -> str:
    """The text of packed ids, decoded ``piece`` ids at a time."""
    ids, stream = array("I", packed), StreamDecoder(tokens)
    return "".join([stream.feed(ids[i:i + piece]) for i in range(0, len(ids), piece)]
                   + [stream.feed((), last=True)])


def encode_documents(docs: DataFrame, text_col: str = "text",
                     ranks_path: str | None = None) -> DataFrame:
    """``docs`` with ``token_ids`` (packed) and ``decoded`` (their text).

    Both replace input columns of the same name. A null text counts as empty,
    repeated rows are encoded each, and an empty table gives no rows.
    """
    # The vocabulary is a file of bounded size, read where the job starts.
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    names = [c for c in docs.columns if c not in ("token_ids", "decoded")]

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, tokens = _coder(ranks)
        for batch in batches:
            # Small slices go back at once, so long texts don't pile up.
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                ids = [encoder.encode(t.as_py() or "") for t in part["_text"]]
                yield (part.drop_columns("_text")
                       .append_column("token_ids", pa.array(ids, pa.binary()))
                       .append_column("decoded", pa.array(
                           [decode(i, tokens) for i in ids], pa.string())))

    schema = docs.select(*names).schema.add("token_ids", "binary").add("decoded", "string")
    return docs.select(*names, docs[text_col].alias("_text")).mapInArrow(code, schema)


def encode_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded bytes."""
    coded = encode_documents(
        table(spark, source_dir, "documents").select("doc_id", "text"))
    return coded.select(
        "doc_id",
        F.expr("cast(octet_length(token_ids) div 4 as long)").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
