from __future__ import annotations

import os
import random
import sys

import pyarrow as pa
import pytest
import regex
import tiktoken

from vendorlens.llm import byte_pairs
from vendorlens.llm.byte_pairs import PARTS, PartEncoder, decoded, encoded, part_starts, ranked_tokens, read_ranks
from vendorlens.llm.text import slices


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def plain(ranks):
    """Another implementation of the same encoding."""
    tokens = {token: rank for rank, token in enumerate(ranked_tokens(ranks))}
    return tiktoken.Encoding("own", pat_str=PARTS, mergeable_ranks=tokens, special_tokens={})


def test_ids_equal_another_encoder(ranks, plain):
    encoder = PartEncoder(ranks)
    rng = random.Random(4)
    signs = ["the", " ", "  ", "\n", "\t", "'ll", "'S", "é", "日本", "٣", "½", "́", "\U0001f600", " ", " ", "\x1c",
             "\x85", "\x00", "a", "b", "1", "-", "_", "▁", "<unk>", "<|endoftext|>", "Ā"]
    for _ in range(2000):
        text = "".join(rng.choices(signs, k=rng.randint(0, 40)))
        assert encoder.encode(text) == plain.encode_ordinary(text), text
    for text in ("a" * 5000, " " * 5000, "ab" * 3000, "\n \n" * 999):
        assert encoder.encode(text) == plain.encode_ordinary(text)


def test_every_character_is_split_alike(ranks, plain):
    encoder = PartEncoder(ranks)
    for first in range(0, sys.maxunicode + 1, 4096):
        text = "".join(f"x{c}1{c} " for c in map(chr, range(first, first + 4096)) if not 0xD800 <= ord(c) < 0xE000)
        assert encoder.encode(text) == plain.encode_ordinary(text), hex(first)


def test_tokens_are_their_own_encoding(ranks, plain):
    encoder = PartEncoder(ranks)
    for token in ranked_tokens(ranks)[::7]:
        text = token.decode(errors="ignore")
        assert encoder.encode(text) == plain.encode_ordinary(text)


def test_documents_round_trip(odd, empty, ranks, plain):
    rows = decoded(encoded(odd, ranks), ranks).collect()
    wanted = [(r["doc_id"], (r["text"] or "").encode()) for r in odd.collect()]
    assert sorted(((r["doc_id"], bytes(r["data"])) for r in rows), key=str) == sorted(wanted, key=str)
    assert all(r["ids"] == plain.encode_ordinary(bytes(r["data"]).decode()) for r in rows)
    assert decoded(encoded(empty, ranks), ranks).count() == 0


def test_only_empty_texts(spark, ranks):
    documents = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string").coalesce(1)
    rows = decoded(encoded(documents, ranks), ranks).collect()
    assert [(r["ids"], bytes(r["data"])) for r in rows] == [([], b"")] * 2


def made_up_texts(n):
    """Texts made up for the test, of pieces whose parts depend on what stands beside them."""
    rng = random.Random(7)
    signs = ["'", "'", "s", "t", "re", "ve", "l", "ll", "d", "S", "é", "1", "٣", "-", " ", " ", "\n", "\xa0", "\u3000", "日",
             "\U0001f600", "\u0301"]
    return ["".join(rng.choices(signs, k=rng.choice([0, 1, 2, 3, 8]))) for _ in range(n)]


def test_many_texts_are_split_at_once_as_each_alone(ranks):
    column = pa.array(made_up_texts(30_000))
    texts, = slices(column)
    wanted, begin = [], 0
    for text in column.to_pylist():
        for part in regex.findall(PARTS, text):
            wanted.append(begin)
            begin += len(part.encode())
    assert part_starts(texts, PartEncoder(ranks).kinds).tolist() == wanted


def test_dropped_parts_are_learned_again(ranks, plain, monkeypatch):
    monkeypatch.setattr(byte_pairs, "KEPT", 20_000)
    encoder = PartEncoder(ranks)
    tokens = len(encoder.known)
    column = pa.array([text * 3 for text in made_up_texts(5000)])
    for texts in slices(column, 1000):
        found = encoder.encode_slice(texts).to_pylist()
        wanted = column.slice(texts.first, len(texts)).to_pylist()
        assert found == [plain.encode_ordinary(text) for text in wanted]
    assert tokens <= len(encoder.known) < tokens + 1000
