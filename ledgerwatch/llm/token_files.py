"""Token-id files with directly addressable codes.

A document's ids are cut into 8-bit pieces, lowest first. Level 0 holds the
first piece of every id, and a bitmap marks the ids that go on; level 1 holds
the second pieces of just those, and so on. The place of an id in the next
level is the number of marks before it, which a directory of counts every 512
bits gives at once. Any token can thus be read without decoding its
neighbours, and small ids take less room.

Files are Parquet, in ascending doc_id order: (doc_id, part, part_start,
n_tokens, codes). ``part`` numbers the files in order and ``part_start``
counts the ids before the document within its file.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import filterfalse
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers
from tokenizers.models import BPE

from ledgerwatch.llm.tables import documents, tokenizer_path
from ledgerwatch.session import new_run_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
RANK_STEP = 512
# Different words a worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_500_000
ROWS_PER_BATCH = 256
FILE_SCHEMA = "doc_id long, part int, part_start long, n_tokens long, codes binary"
# Lower-case Latin letters, which the tokenizer's normalization leaves alone, then signs that start
# a token of their own. An apostrophe does not: it can belong to a contraction.
_LETTERS_AND_SIGNS = re.compile(r"([a-zß-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


def pack(ids: np.ndarray) -> bytes:
    """Directly addressable codes of unsigned 32-bit ids."""
    out, rest = [], np.asarray(ids, np.uint32)
    while len(rest):
        more = rest > 255
        starts = np.add.reduceat(more, np.arange(0, len(more), RANK_STEP), dtype=np.uint32)
        ranks = np.concatenate(([0], np.cumsum(starts[:-1]))).astype("<u4")
        out += [
            np.array([len(rest)], "<u4").tobytes(),
            (rest & 255).astype(np.uint8).tobytes(),
            np.packbits(more, bitorder="little").tobytes(),
            ranks.tobytes(),
        ]
        rest = rest[more] >> 8
    return b"".join(out)


def _levels(codes: bytes) -> Iterator[tuple[int, int, int, int]]:
    """(count, codes, bitmap, ranks) of each level, the last three as offsets."""
    at = 0
    while at < len(codes):
        count = int.from_bytes(codes[at : at + 4], "little")
        bitmap = at + 4 + count
        ranks = bitmap + (count + 7) // 8
        yield count, at + 4, bitmap, ranks
        at = ranks + 4 * -(-count // RANK_STEP)


def unpack(codes: bytes) -> np.ndarray:
    """All ids."""
    ids, places = np.zeros(0, np.uint32), None
    for shift, (count, start, bitmap, _) in enumerate(_levels(codes)):
        values = np.frombuffer(codes, np.uint8, count, start).astype(np.uint32) << np.uint32(8 * shift)
        more = np.unpackbits(np.frombuffer(codes, np.uint8, (count + 7) // 8, bitmap), count=count, bitorder="little")
        if places is None:
            ids, places = values, np.arange(count)
        else:
            ids[places] |= values
        places = places[more.view(bool)]
    return ids


def token_at(codes: bytes, index: int) -> int:
    """One id, from a few bytes of each level."""
    value = 0
    for shift, (count, start, bitmap, ranks) in enumerate(_levels(codes)):
        if not 0 <= index < count:
            raise IndexError(index)
        value |= codes[start + index] << (8 * shift)
        if not codes[bitmap + index // 8] >> (index % 8) & 1:
            return value
        block = index // RANK_STEP
        before = int.from_bytes(codes[bitmap + block * RANK_STEP // 8 : bitmap + index // 8 + 1], "little")
        before &= (1 << (index - block * RANK_STEP)) - 1
        index = int.from_bytes(codes[ranks + 4 * block : ranks + 4 * block + 4], "little") + before.bit_count()
    raise IndexError(index)


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, each different word once."""

    def __init__(self, tokenizer_json: bytes) -> None:
        self.tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # The library's own memory of words would only cost time here: no word comes twice.
        model = json.loads(tokenizer_json)["model"]
        self.tokenizer.model = BPE(
            vocab=model["vocab"],
            merges=[tuple(pair) for pair in model["merges"]],
            cache_capacity=0,
            end_of_word_suffix=model["end_of_word_suffix"],
        )
        # For words that need no normalization and are one piece: the same merges without those steps.
        self.letters_only = Tokenizer(self.tokenizer.model)
        self.letters_only.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        self.specials = [t.content.encode().lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.id_type = np.dtype("<u2" if len(self.ends_word) <= 1 << 16 else "<u4")
        self.words: dict[bytes, bytes] = {}

    def _whole(self, texts: list[str], tokenizer: Tokenizer | None = None) -> list[bytes]:
        found = (tokenizer or self.tokenizer).encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, self.id_type).tobytes() for e in found]

    def _ids(self, data: bytes) -> np.ndarray:
        return np.frombuffer(data, self.id_type)

    def _learn_joined(self, words: list[bytes], tokenizer: Tokenizer) -> list[bytes]:
        """Encode words of letters many at a time, cut apart at the tokens that end a word; returns what is left."""
        left: list[bytes] = []
        blocks = [words[start : start + 500] for start in range(0, len(words), 500)]
        joined = [b" ".join(block).decode() for block in blocks]
        for block, ids in zip(blocks, map(self._ids, self._whole(joined, tokenizer)), strict=True):
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(block):
                data, at = ids.tobytes(), 0
                for word, end in zip(block, (ends * self.id_type.itemsize).tolist(), strict=True):
                    self.words[word] = data[at:end]
                    at = end
            else:
                left += block
        return left

    def _learn(self, unknown: set[bytes]) -> None:
        """Ids of new words. Signs at the end of a word are encoded apart from its letters."""
        ending: dict[bytes, tuple[bytes, bytes]] = {}
        latin, letters, others = set(), [], []
        for word in unknown:
            text = word.decode()
            match = _LETTERS_AND_SIGNS.fullmatch(text)
            if match is None:
                (letters if text.isalpha() else others).append(word)
            elif match[2]:
                signs = match[2].encode()
                ending[word] = word[: -len(signs)], signs
            else:
                latin.add(word)
        latin.update(base for base, _ in ending.values())
        others += filterfalse(self.words.__contains__, {signs for _, signs in ending.values()})
        others += self._learn_joined(list(filterfalse(self.words.__contains__, latin)), self.letters_only)
        others += self._learn_joined(letters, self.tokenizer)
        self.words.update(zip(others, self._whole([w.decode() for w in others]), strict=True))
        self.words.update({word: self.words[base] + self.words[signs] for word, (base, signs) in ending.items()})

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, as the tokenizer gives them for the whole text.

        Words are told apart at ASCII white space and lower-cased in A-Z, as
        the tokenizer does itself. Texts that may hold a special token go to
        the tokenizer whole.
        """
        split: list[list[bytes] | None] = []
        for text in texts:
            data = text.encode().lower()
            split.append(None if any(s in data for s in self.specials) else data.split())
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        unknown: set[bytes] = set()
        found: list[tuple[list[bytes | None], list[int]]] = []
        for words in split:
            ids = list(map(self.words.get, words or ()))
            gaps = [i for i, known in enumerate(ids) if known is None] if None in ids else []
            unknown.update(words[i] for i in gaps)
            found.append((ids, gaps))
        self._learn(unknown)
        out = []
        for text, words, (ids, gaps) in zip(texts, split, found, strict=True):
            for i in gaps:
                ids[i] = self.words[words[i]]
            out.append(self._ids(self._whole([text])[0] if words is None else b"".join(ids)))
        return out


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: bytes) -> WordEncoder:
    return WordEncoder(tokenizer_json)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str | None = None, end_id: int = END_ID) -> None:
    """Encode every row of ``docs`` (doc_id, text) into files under ``folder``, in ascending doc_id order.

    Each document ends with ``end_id``; a null text counts as empty. The
    tokenizer must drop white space, lower-case, and mark the ends of words.
    """
    source = Path(tokenizer_file or tokenizer_path(TOKENIZER_FILE)).read_bytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part, total = _encoder(source), TaskContext.get().partitionId(), 0
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_BATCH):
                rows = batch.iloc[start : start + ROWS_PER_BATCH]
                ids = [np.append(e.astype(np.uint32), np.uint32(end_id)) for e in encoder.encode([t or "" for t in rows["text"]])]
                counts = np.array([len(i) for i in ids], np.int64)
                starts = total + np.cumsum(counts) - counts
                total += int(counts.sum())
                yield pd.DataFrame(
                    {
                        "doc_id": rows["doc_id"].to_numpy(),
                        "part": part,
                        "part_start": starts,
                        "n_tokens": counts,
                        "codes": [pack(i) for i in ids],
                    }
                )

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(run, FILE_SCHEMA).write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, codes): ``start`` counts the ids of all documents before."""
    files = spark.read.schema(FILE_SCHEMA).parquet(folder)
    # One row per file, so the codes stay where they are.
    sums = files.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    bases = sums.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("base"))
    return files.join(F.broadcast(bases), "part").select(
        "doc_id", (F.col("base") + F.col("part_start")).alias("start"), "n_tokens", "codes"
    )


def with_id_checksums(tokens: DataFrame) -> DataFrame:
    """Rows of ``read_token_files`` with the CRC-32 of their ids in place of the codes."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sums = [zlib.crc32(unpack(c).astype("<u4").tobytes()) for c in batch["codes"]]
            yield batch.drop(columns="codes").assign(ids_crc32=np.array(sums, np.int64))

    return tokens.mapInPandas(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files, then list each document's place and checksum as read back."""
    folder = new_run_folder(spark, "token_files")
    write_token_files(documents(spark, root), folder)
    return with_id_checksums(read_token_files(spark, folder))
