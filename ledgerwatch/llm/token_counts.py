"""Token counts under a unigram vocabulary, scoring shared word beginnings once.

Each word takes the cut into vocabulary pieces with the highest total score.
The best score up to a letter depends on the letters before it only, so words
that begin alike share it. New words enter a trie; a walk through the trie
scores each letter once for all words below it and stores the number of
pieces where a word ends.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.llm.tables import documents, tokenizer_path

PIECES_FILE = "piece_bpe_32k.model"
WORD_START = "▁"
# Different words a worker remembers before it starts afresh.
REMEMBERED_WORDS = 600_000
ROWS_PER_BATCH = 256


class UnigramCounter:
    """Counts tokens of whole texts, remembering the counts of words.

    The vocabulary file ranks its pieces but holds no probabilities; a piece
    of rank r gets the probability that Zipf's law gives to rank r. A
    character outside the vocabulary costs one token per UTF-8 byte, each as
    unlikely as the last piece.
    """

    def __init__(self, model: bytes) -> None:
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        usable = [
            i
            for i in range(pieces.get_piece_size())
            if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i))
        ]
        ranked = sorted(usable, key=lambda i: -pieces.get_score(i))
        total = math.log(sum(1 / r for r in range(1, len(ranked) + 1)))
        self.scores = {pieces.id_to_piece(i): -math.log(r) - total for r, i in enumerate(ranked, 1)}
        self.worst = -math.log(len(ranked) + 1) - total
        self.longest = max(map(len, self.scores))
        self.words: dict[str, int] = {}

    def _step(self, letters: str, best: list[tuple[float, int]]) -> tuple[float, int]:
        """Best (score, -pieces) for all of ``letters``, given those of its beginnings."""
        end, spare = len(letters), len(letters[-1].encode())
        score, count = best[end - 1]
        top = (score + spare * self.worst, count - spare)
        for start in range(max(0, end - self.longest), end):
            piece = self.scores.get(letters[start:])
            if piece is not None:
                score, count = best[start]
                top = max(top, (score + piece, count - 1))
        return top

    def learn(self, words: set[str]) -> None:
        """Store the token counts of new words."""
        trie: dict = {}
        for word in words:
            node = trie
            for letter in WORD_START + word:
                node = node.setdefault(letter, {})
            node[""] = word
        path, letters = [(0.0, 0)], ""
        # A stack instead of recursion: words can be longer than Python's call depth.
        waiting = [(1, letter, node) for letter, node in trie.items()]
        while waiting:
            depth, letter, node = waiting.pop()
            letters = letters[: depth - 1] + letter
            del path[depth:]
            path.append(self._step(letters, path))
            for following, below in node.items():
                if following:
                    waiting.append((depth + 1, following, below))
                else:
                    self.words[below] = -path[depth][1]

    def count(self, texts: list[str]) -> list[tuple[int, int]]:
        """(words, tokens) of each text."""
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        split = [t.split() for t in texts]
        known = [list(map(self.words.get, words)) for words in split]
        gaps = [[i for i, count in enumerate(counts) if count is None] if None in counts else [] for counts in known]
        self.learn({words[i] for words, missing in zip(split, gaps, strict=True) for i in missing})
        for words, counts, missing in zip(split, known, gaps, strict=True):
            for i in missing:
                counts[i] = self.words[words[i]]
        return [(len(counts), sum(counts)) for counts in known]


@lru_cache(maxsize=1)
def _counter(model: bytes) -> UnigramCounter:
    return UnigramCounter(model)


def count_tokens(docs: DataFrame, pieces_file: str | None = None) -> DataFrame:
    """(doc_id, n_words, n_tokens) for every row of ``docs`` (doc_id, text).

    Words are runs without white space. Null and blank texts have none. Other
    columns are ignored, repeated rows stay.
    """
    model = Path(pieces_file or tokenizer_path(PIECES_FILE)).read_bytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = _counter(model)
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_BATCH):
                rows = batch.iloc[start : start + ROWS_PER_BATCH]
                counts = counter.count([t or "" for t in rows["text"]])
                yield pd.DataFrame(
                    {
                        "doc_id": rows["doc_id"].to_numpy(),
                        "n_words": [c[0] for c in counts],
                        "n_tokens": [c[1] for c in counts],
                    }
                )

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, n_words long, n_tokens long")


def count_document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Words and tokens of every document."""
    return count_tokens(documents(spark, root))
