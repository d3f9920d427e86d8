"""Encoding against the tiktoken library, and exact round trips."""

import base64
import os
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from squadmetrics.llm import bpe

RANKS = Path(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
# Made-up texts with odd contents.
TEXTS = [
    None, "", " ", "a", "Hello world", "it's we'll  x\n\n y", "<|endoftext|>", "a" * 3000, " " * 500, "ação ñandú 東京 🙂́",
    "\x00\x1c\x1f\x85᠎​", "1234567890" * 50, "thththth" * 400, "\n \t\r\n", "don'T 'S", "٣٤٥ Ⅷ ½",
]


@pytest.fixture(scope="module")
def codec():
    return bpe.Codec(RANKS.read_bytes())


@pytest.fixture(scope="module")
def library():
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, RANKS.read_bytes().splitlines())}
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def test_odd_texts_match_the_library(codec, library):
    for text in TEXTS[1:]:
        assert _ids(codec.encode(text)) == library.encode_ordinary(text)


@settings(max_examples=300, deadline=None)
@given(st.text() | st.text("abcdehtins '", max_size=80))
def test_any_text_matches_the_library_and_comes_back(codec, library, text):
    ids = codec.encode(text)
    assert _ids(ids) == library.encode_ordinary(text)
    assert codec.decode(ids) == text.encode()


@settings(max_examples=300, deadline=None)
@given(st.binary(min_size=1, max_size=60) | st.text("aeinrst", min_size=1, max_size=60).map(str.encode))
def test_walking_matches_gives_the_merges(codec, piece):
    expected = [piece] if piece in codec.ranks else codec.merges(piece)[-1]
    assert [codec.tokens[i] for i in codec.encode_piece(piece)] == expected


def test_columns(spark, library):
    ranks = bpe.read_ranks(spark, str(RANKS))
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "i int, text string")
    found = rows.select("i", bpe.token_ids(F.col("text"), ranks).alias("ids")).select("i", "ids", bpe.decoded(F.col("ids"), ranks).alias("back"))
    for row in found.collect():
        text = TEXTS[row.i] or ""
        assert _ids(row.ids) == library.encode_ordinary(text)
        assert bytes(row.back) == text.encode()


def test_texts_of_ascii_characters_are_split_alike(codec):
    every = [chr(i) for i in range(128)]
    text = "".join(a + b + c for a in every for b in every for c in " a1\n'")
    assert codec.ascii_pieces(text) == codec.pieces(text)


def test_pieces_in_use_are_encoded_once(codec, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 20)
    made = bpe.Codec(b"\n".join(RANKS.read_bytes().splitlines()[:256]))
    encoded, encode_piece = [], made.known.encode_piece
    made.known.encode_piece = lambda piece: encoded.append(piece) or encode_piece(piece)
    for i in range(200):
        made.encode(f"often {i}")
    assert encoded.count(b"often") == 1
