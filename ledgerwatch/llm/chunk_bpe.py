"""Byte-level BPE encoding that reuses chunks shared by documents.

Texts are cut where a rolling hash of the last characters hits a pattern, so
equal passages fall into equal chunks wherever they stand. A chunk is encoded
once per worker process and reused for every later document that holds it.
Near a cut the tokens of a lone chunk can differ from those of the whole text:
there the seam between two chunks is encoded again, widened to the nearest
points on either side where both readings must agree. Such a point is a single
space between two letters or digits, which starts a new token whatever
surrounds it.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.tables import documents, tokenizer_path

# How the vocabulary splits text into pieces before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
RANKS_FILE = "byte_bpe_50k.tiktoken"

# The split pattern can't match runs of nearly a million blanks; long ones are split here as it would.
LONG_BLANKS = 100_000
_BLANKS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG_BLANKS)

HASH_WINDOW = 16
HASH_FACTOR = 0x9E3779B1
CUT_BITS = 10  # one cut in 1,024 characters on average
MIN_CHUNK = 64
# Characters of chunk text that a worker remembers before it starts afresh.
REMEMBERED_CHARS = 12_000_000
ROWS_PER_BATCH = 256


def cut_points(text: str) -> list[int]:
    """Ends of the chunks of ``text``, its length last; cuts depend on nearby characters only."""
    h = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    width, factor = 1, HASH_FACTOR
    while width < HASH_WINDOW and len(h) > width:
        h = h[:-width] + h[width:] * np.uint32(factor)
        factor = factor * factor % (1 << 32)
        width *= 2
    hits = np.flatnonzero((h * np.uint32(HASH_FACTOR)) >> np.uint32(32 - CUT_BITS) == 0) + width
    ends, last = [], 0
    for hit in hits.tolist():
        if hit - last >= MIN_CHUNK and hit < len(text):
            ends.append(hit)
            last = hit
    return [*ends, len(text)]


def _certain_start(text: str, forwards: bool) -> int:
    """First or last position of a space between two letters or digits; -1 without one."""
    at = text.find(" ", 1, -1) if forwards else text.rfind(" ", 1, -1)
    while at > 0 and not (text[at - 1].isalnum() and text[at + 1].isalnum()):
        at = text.find(" ", at + 1, -1) if forwards else text.rfind(" ", 1, at)
    return at


class ChunkEncoder:
    """Encodes whole texts, remembering the chunks it has seen."""

    def __init__(self, ranks: bytes) -> None:
        pairs = (line.split() for line in ranks.splitlines() if line)
        merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.end_id = len(merges)
        self.encoding = tiktoken.Encoding(
            "bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={END_OF_TEXT: self.end_id}
        )
        self.chunks: dict[str, tuple[int, int, bytes]] = {}
        self.chars = 0

    def _plain(self, text: str) -> bytes:
        out, at = [], 0
        for run in _BLANKS.finditer(text) if len(text) >= LONG_BLANKS else ():
            # The last blank belongs to what follows.
            end = run.end() - (run.end() < len(text))
            out.append(self._pieces(text[at : run.start()]))
            out.append(np.array(self.encoding._encode_single_piece(text[run.start() : end].encode()), "<u4").tobytes())
            at = end
        return b"".join([*out, self._pieces(text[at:])])

    def _pieces(self, text: str) -> bytes:
        return np.asarray(self.encoding.encode_to_numpy(text, disallowed_special=()), "<u4").tobytes()

    def _chunk(self, chunk: str) -> tuple[int, int, bytes]:
        """(first, last, ids): the certain starts of a chunk and the tokens between them."""
        known = self.chunks.get(chunk)
        if known is None:
            first = _certain_start(chunk, forwards=True)
            last = _certain_start(chunk, forwards=False)
            known = (first, last, self._plain(chunk[first:last]) if 0 < first < last else b"")
            if self.chars > REMEMBERED_CHARS:
                self.chunks.clear()
                self.chars = 0
            self.chunks[chunk] = known
            self.chars += len(chunk)
        return known

    def _part(self, text: str) -> list[bytes]:
        out, begin, seam = [], 0, 0
        for end in cut_points(text) if text else []:
            first, last, ids = self._chunk(text[begin:end])
            if ids:
                out += [self._plain(text[seam : begin + first]), ids]
                seam = begin + last
            begin = end
        return [*out, self._plain(text[seam:])]

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian 32-bit integers; the end-of-text mark in a text is its own token."""
        out: list[bytes] = []
        for number, part in enumerate(text.split(END_OF_TEXT)):
            if number:
                out.append(np.array([self.end_id], "<u4").tobytes())
            out += self._part(part)
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        return self.encoding.decode(np.frombuffer(ids, "<u4").tolist(), errors="replace")


@lru_cache(maxsize=1)
def _encoder(ranks: bytes) -> ChunkEncoder:
    return ChunkEncoder(ranks)


def encode_documents(docs: DataFrame, ranks_file: str | None = None, decode: bool = False) -> DataFrame:
    """(doc_id, ids) for every row of ``docs`` (doc_id, text), and ``decoded``, the text read back, if asked for.

    ``ids`` is binary: little-endian unsigned 32-bit integers. A null text
    counts as empty and has no ids. Other columns are ignored, repeated rows
    stay. The rank file is read on the driver and sent along with the code.
    """
    ranks = Path(ranks_file or tokenizer_path(RANKS_FILE)).read_bytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(ranks)
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_BATCH):
                rows = batch.iloc[start : start + ROWS_PER_BATCH]
                out = pd.DataFrame({"doc_id": rows["doc_id"], "ids": [encoder.encode(t or "") for t in rows["text"]]})
                if decode:
                    out["decoded"] = [encoder.decode(ids) for ids in out["ids"]]
                yield out

    schema = "doc_id long, ids binary" + ", decoded string" * decode
    return docs.select("doc_id", "text").mapInPandas(run, schema)


def decode_documents(encoded: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """(doc_id, text) from (doc_id, ids) as ``encode_documents`` returns them; null ids give an empty text."""
    ranks = Path(ranks_file or tokenizer_path(RANKS_FILE)).read_bytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(ranks)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text": [encoder.decode(i or b"") for i in batch["ids"]]})

    return encoded.select("doc_id", "ids").mapInPandas(run, "doc_id long, text string")


def encoding_digests(docs: DataFrame) -> DataFrame:
    """Token count and digests of the ids and of the text decoded from them, per document."""
    return encode_documents(docs, decode=True).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def encode_and_decode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Round trip of every document through the byte-level vocabulary."""
    return encoding_digests(documents(spark, root))
