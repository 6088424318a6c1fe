"""Encoders that reuse words and chunks give the library's ids for the whole text."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerwatch.llm import chunk_bpe, token_counts, token_files
from ledgerwatch.llm.tables import tokenizer_path
from ledgerwatch.session import new_run_folder

PASSAGE = "The quick brown fox, aged 12, doesn't jump over   the lazy dog's tail.\n\nÉté à Köln; it's fine. " * 30
# Made-up texts for the tests: empty, blank, repeated, unbroken, mixed scripts and special-token marks.
ODD_TEXTS = [
    None, "", " ", "\n\n  \t", "a", "'re 'll" * 40, "x" * 5000, "ab " * 3000, PASSAGE, "Z" + PASSAGE, PASSAGE[::-1],
    "before<|endoftext|>after <|endoftext|>", "<|startoftext|> Hello<|ENDOFTEXT|>", "日本語 тест ΣΑΣ İstanbul å é",
    "tab\there\x1cand\x85there no break", "1234 5.6.7 ... ?!,. e.g., i.e.. A.B.", "word," * 50, PASSAGE,
]
SCHEMA = "doc_id long, text string, ids string, start long"


def docs(spark):
    # The extra columns are named like columns of the results.
    return spark.createDataFrame([(7 * i, t, "x", 1) for i, t in enumerate(ODD_TEXTS)], SCHEMA)


def library(name):
    return Tokenizer.from_file(tokenizer_path(name))


def test_chunk_encoding_equals_the_library(spark):
    rows = {r["doc_id"]: r for r in chunk_bpe.encoding_digests(docs(spark)).collect()}
    whole = library("byte_bpe_50k.json")
    for i, text in enumerate(ODD_TEXTS):
        ids = whole.encode(text or "", add_special_tokens=False).ids
        decoded = whole.decode(ids, skip_special_tokens=False).encode()
        row = rows[7 * i]
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(decoded).hexdigest()


def test_very_long_blank_runs_are_encoded_like_the_library():
    with open(tokenizer_path(chunk_bpe.RANKS_FILE), "rb") as file:
        encoder = chunk_bpe.ChunkEncoder(file.read())
    whole = library("byte_bpe_50k.json")
    for blank in " \t\n":
        run = blank * 2_000_000
        for text in (f"one{run}two", f"one {run}"):
            ids = np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
            assert encoder.encode(text) == ids


def test_decoding_restores_the_texts(spark):
    encoded = chunk_bpe.encode_documents(docs(spark))
    back = {r["doc_id"]: r["text"] for r in chunk_bpe.decode_documents(encoded).collect()}
    assert back == {7 * i: t or "" for i, t in enumerate(ODD_TEXTS)}
    assert chunk_bpe.encode_documents(docs(spark).limit(0)).count() == 0


def test_shared_chunks_are_encoded_once():
    with open(tokenizer_path(chunk_bpe.RANKS_FILE), "rb") as file:
        encoder = chunk_bpe.ChunkEncoder(file.read())
    rng = random.Random(9)
    text = "".join(rng.choices("abcdefghij   ", k=30_000))
    encoder.encode(text)
    known = len(encoder.chunks)
    encoder.encode("Something else first. " + text)
    assert known > 10 and len(encoder.chunks) <= known + 2


def test_token_files_are_in_order_and_exact(spark):
    folder = new_run_folder(spark, "token_files_test")
    token_files.write_token_files(docs(spark).repartition(3), folder)
    stored = token_files.read_token_files(spark, folder)
    sums = {r["doc_id"]: r for r in token_files.with_id_checksums(stored).collect()}
    whole, start = library("word_bpe_49k.json"), 0
    for i, text in enumerate(ODD_TEXTS):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        row = sums[7 * i]
        assert (row["start"], row["n_tokens"]) == (start, len(ids)), text
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes()), text
        start += len(ids)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300), max_size=1500))
def test_any_token_is_read_alone(ids):
    codes = token_files.pack(np.array(ids, np.uint32))
    assert token_files.unpack(codes).tolist() == ids
    for index in range(0, len(ids), 97):
        assert token_files.token_at(codes, index) == ids[index]
    with pytest.raises(IndexError):
        token_files.token_at(codes, len(ids))


def _fewest(counter, word):
    """Best (score, -pieces) of a word by trying every cut."""
    letters = token_counts.WORD_START + word
    best = {0: (0.0, 0)}
    for end in range(1, len(letters) + 1):
        spare = len(letters[end - 1].encode())
        options = [(best[end - 1][0] + spare * counter.worst, best[end - 1][1] - spare)]
        for start in range(end):
            if letters[start:end] in counter.scores:
                options.append((best[start][0] + counter.scores[letters[start:end]], best[start][1] - 1))
        best[end] = max(options)
    return -best[len(letters)][1]


def test_token_counts_equal_a_search_of_all_cuts(spark):
    with open(tokenizer_path(token_counts.PIECES_FILE), "rb") as file:
        counter = token_counts.UnigramCounter(file.read())
    rows = {r["doc_id"]: r for r in token_counts.count_tokens(docs(spark)).collect()}
    for i, text in enumerate(ODD_TEXTS):
        words = (text or "").split()
        if max(map(len, words), default=0) < 100:
            assert rows[7 * i]["n_words"] == len(words)
            assert rows[7 * i]["n_tokens"] == sum(_fewest(counter, w) for w in words)


def test_vocabulary_files_come_from_the_named_folder():
    assert tokenizer_path("x.json", "/some/folder") == "/some/folder/x.json"
    assert tokenizer_path("x.json").startswith(os.environ["TOKENIZER_DIR"])
