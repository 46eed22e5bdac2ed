"""Encoding against the tokenizer library, and decoding as a round trip."""

import random
import tracemalloc
from array import array

import pytest
import tiktoken

from climstar.llm.bpe import StreamDecoder, TextEncoder, encode_documents
from climstar.llm.vocabulary import SPLIT_PATTERN, read_ranks

PARTS = ["a", "b", "the", " ", "  ", "\n", "é", "漢字", "1", "23", "'s", "!!", "aaaa", "\t",
         "ing", "Zz", "😀", "=-", " ", "<|endoftext|>"]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks()


def made_texts(n):
    rng = random.Random(4)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, 60))) for _ in range(n)]


def test_ids_equal_the_library(ranks):
    library = tiktoken.Encoding("library", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                special_tokens={})
    encoder = TextEncoder(ranks, memory=500_000)  # forgets again and again
    for text in [*made_texts(1500), "x" * 30_000, " ", " a", "a ", "a b\n\n c"]:
        assert array("I", encoder.encode(text)).tolist() == library.encode_ordinary(text)


def test_texts_without_spaces_keep_to_the_memory(ranks):
    library = tiktoken.Encoding("library", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                special_tokens={})
    rng = random.Random(6)
    encoder = TextEncoder(ranks, memory=4 << 20)
    states = encoder.word.__self__
    tracemalloc.start()
    held = tracemalloc.get_traced_memory()[0]
    for _ in range(6):
        text = "".join(chr(rng.randint(0x4E00, 0x9FFF)) for _ in range(20_000))
        assert array("I", encoder.encode(text)).tolist() == library.encode_ordinary(text)
        assert len(states.states) <= states.limit + 1 and not len(encoder)
    del text
    assert tracemalloc.get_traced_memory()[0] - held < 8 << 20
    tracemalloc.stop()


def test_decoding_carries_open_characters(ranks):
    tokens = {rank: token for token, rank in ranks.items()}
    text = "né 漢字 😀 end"
    stream = StreamDecoder(tokens)
    ids = [ranks[bytes([b])] for b in text.encode()]
    pieces = [stream.feed([i]) for i in ids] + [stream.feed((), last=True)]
    assert "".join(pieces) == text and all(len(p) <= 1 for p in pieces)
    assert StreamDecoder(tokens).feed([ranks[b"\xe6"]], last=True) == "�"


def test_documents_come_back_whole(spark):
    texts = [None, "", *made_texts(40), "long " * 40_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, decoded int")
    for r in encode_documents(docs).collect():
        assert r.decoded == (texts[r.doc_id] or "")
        assert len(r.token_ids) % 4 == 0
    assert encode_documents(docs.limit(0)).count() == 0
