"""Toxicity scores from a support vector machine with a subsequence string kernel.

The kernel compares two words by the four-letter subsequences they share,
gaps allowed: each occurrence counts less the wider it is spread. An insult
with letters put in between, or with another ending, therefore stays close to
the original. A set of landmark words stands in for the full kernel matrix
(the Nyström method), and a linear machine is trained on the words of labelled
texts. Clean texts may hold one word that looks toxic, and long ones more often
than short ones. A text is therefore judged by its three most toxic words
against its number of words; a second, small linear machine learns how.

For scoring, the landmarks and the machine's weights fold into one weight per
subsequence, so that a word costs a few table lookups.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from heapq import nlargest, nsmallest
from itertools import combinations
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.tables import documents, id_remainder
from ledgerwatch.sources.tables import read_table

DECAY = 0.6
SUBSEQUENCE = 4
LETTERS = 32
LONGEST_WORD = 20  # longer runs of letters are read in overlapping pieces
LANDMARKS = 240
EXAMPLES = 4_000  # words of each class in a training round
SCALE = 2.0  # how fast the score rises with the margin of a text
TOP_WORDS = 3  # words of a text that its score rests on
FOLDS, HELD_OUT_FOLD = 5, 0
# Labelled texts of each class for training, and their greatest length; these bound what reaches the driver.
TEXTS_PER_CLASS = 2_500
TRAINING_CHARS = 50_000
REMEMBERED_WORDS = 600_000
BLAME = 8.0  # harm of a blamed clean text against a missed toxic one
SPOILT = 6  # examples with an inserted letter per toxic word

_WORD = re.compile(r"\w+(?:[-.*'’]\w+)*")
_INSERTED = re.compile(r"[\W\d_]+")
# Runs of pieces of one letter, and of one or two, with anything but letters between them.
_SPACED = [re.compile(rf"(?<![^\W\d_]){p}(?:[\W\d_]++{p})+") for p in (r"[^\W\d_](?![^\W\d_])", r"[^\W\d_]{1,2}+(?![^\W\d_])")]


def words_of(text: str | None) -> set[str]:
    """Different lower-case words of a text, inner signs and digits removed; long ones in pieces."""
    return _letters_only(set(_WORD.findall((text or "").lower())))


def joined_words_of(text: str | None) -> set[str]:
    """Words that a text may hide by other signs inside or by spacing them out.

    These are whatever stands between two spaces, and runs of very short
    pieces, each joined to one word.
    """
    lower = (text or "").lower()
    return _letters_only({t for t in set(lower.split()) if not t.isalpha()}.union(*(p.findall(lower) for p in _SPACED)))


def _letters_only(raw: set[str]) -> set[str]:
    out = set()
    for word in raw:
        word = word if word.isalpha() else _INSERTED.sub("", word)
        if len(word) <= LONGEST_WORD:
            out.add(word)
        else:
            out.update(word[i : i + LONGEST_WORD] for i in range(0, len(word) - LONGEST_WORD // 2, LONGEST_WORD // 2))
    return out - {""}


@lru_cache(maxsize=None)
def _subsequences(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all subsequences of a word, and their weights scaled to unit norm."""
    places = np.array(list(combinations(range(length), SUBSEQUENCE)), np.int64).reshape(-1, SUBSEQUENCE)
    weights = DECAY ** (places[:, -1] - places[:, 0] + 1.0)
    return places, (weights / max(np.sqrt((weights**2).sum()), 1e-12)).astype(np.float32)


def _features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Subsequences of equally long words as (words, subsequences) numbers, and the weight of each place.

    The ends of a word count as letters, so that an insult inside an
    unrelated longer word is less like the insult.
    """
    places, weights = _subsequences(len(words[0]) + 2)
    marked = "".join(f"<{w}>" for w in words)
    letters = np.frombuffer(marked.encode("utf-32-le"), np.uint32).reshape(len(words), -1)
    c = (letters % LETTERS).astype(np.int32)  # rare letters share a number
    ids = c[:, places[:, 0]]
    for k in range(1, SUBSEQUENCE):
        ids = ids * LETTERS + c[:, places[:, k]]
    return ids, weights


def _by_length(words: list[str], at_once: int = 500) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Groups of equally long words of three letters or more, with their places in the list."""
    lengths = np.array([len(w) for w in words], np.int64)
    for length in np.unique(lengths[lengths >= 3]):
        places = np.flatnonzero(lengths == length)
        for start in range(0, len(places), at_once):
            part = places[start : start + at_once]
            yield part, [words[i] for i in part]


def kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Subsequence kernel between two lists of words, scaled by word length."""
    marked = [(part, *_features(same)) for part, same in _by_length(landmarks)]
    used = np.unique(np.concatenate([ids.ravel() for _, ids, _ in marked]))
    place = np.full(LETTERS**SUBSEQUENCE, len(used), np.int32)
    place[used] = np.arange(len(used))
    small = np.zeros((len(used) + 1, len(landmarks)), np.float32)
    for part, ids, weights in marked:
        np.add.at(small, (place[ids], part[:, None]), weights)
    out = np.zeros((len(words), len(landmarks)), np.float32)
    for part, same in _by_length(words, 50):
        ids, weights = _features(same)
        out[part] = weights @ small[place[ids]]
    return out


@dataclass
class ToxicityModel:
    """One weight per subsequence, a cut between the classes, and the scale that turns margins into scores.

    ``blend`` weighs the evidence of a text: its top margins and the logarithm of its number of words.
    """

    weights: np.ndarray
    cut: float
    scale: float
    blend: np.ndarray = field(default_factory=lambda: np.eye(TOP_WORDS + 1)[0])
    known: dict[str, float] = field(default_factory=dict, repr=False)

    def word_margins(self, words: list[str]) -> np.ndarray:
        """Signed margins; words of fewer than three letters have none and get 0."""
        out = np.zeros(len(words))
        for part, same in _by_length(words):
            ids, weights = _features(same)
            out[part] = self.weights[ids] @ weights
        return out

    def evidence(self, split: list[set[str]]) -> np.ndarray:
        """Margins of the most toxic words of each text, 0 where it has fewer, and the logarithm of its size."""
        unknown = list(set().union(*split) - self.known.keys())
        if len(self.known) + len(unknown) > REMEMBERED_WORDS:
            self.known.clear()
            unknown = list(set().union(*split))
        self.known.update(zip(unknown, self.word_margins(unknown).tolist(), strict=True))
        out = np.zeros((len(split), TOP_WORDS + 1))
        for row, words in zip(out, split, strict=True):
            top = nlargest(TOP_WORDS, map(self.known.__getitem__, words))
            row[: len(top)] = top
            row[-1] = math.log(len(words) + 1)
        return out

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Score of each text between 0 and 1, 0.5 at the cut between the classes."""
        margins = self.evidence([words_of(t) | joined_words_of(t) for t in texts]) @ self.blend
        return 1 / (1 + np.exp(-np.clip((margins - self.cut) * self.scale, -30, 30)))


def _one_of_each(texts: dict[str, int]) -> tuple[list[str], list[str]]:
    """Toxic and clean texts, one of each group of near copies.

    Texts whose two smallest hashes of longer words are equal share most of
    their words. Without this, chance words of an often copied toxic text
    would look toxic.
    """
    kept: dict[tuple[int, tuple[int, ...]], str] = {}
    for text, label in texts.items():
        if words := words_of(text):
            smallest = tuple(nsmallest(2, (crc32(w.encode()) for w in words if len(w) >= 6)))
            kept.setdefault((label, smallest), text)
    return [t for (label, _), t in kept.items() if label], [t for (label, _), t in kept.items() if not label]


def train(texts: list[str], toxic: list[int], landmarks: int = LANDMARKS, rounds: int = 3) -> ToxicityModel | None:
    """Fit the machine to labelled texts; None unless both classes occur.

    Labels hold for texts, not words. At first, words count as toxic whose
    beginning stands in more toxic texts than chance allows. Later rounds keep those that the
    machine confirms, and add the most toxic word, unknown to clean texts, of each
    toxic text that has none of them. Toxic words also serve as examples with a letter put inside.
    Words of clean texts are clean throughout; those the machine finds worst
    are always among the examples.
    """
    chosen = _one_of_each(dict(zip(texts, map(int, toxic), strict=True)))
    bad, good = ([words_of(t) for t in group] for group in chosen)
    if not bad or not good:
        return None
    in_bad = Counter(w for ws in bad for w in ws if len(w) > 2)
    in_good = Counter(w for ws in good for w in ws if len(w) > 2)
    stems = _toxic_stems(bad, good)
    positive = {w for w, n in in_bad.items() if n > in_good[w] and not stems.isdisjoint(_beginnings(w))}
    if not positive:
        positive = {max(ws, key=lambda w: (in_bad[w] / (in_good[w] + 0.1), w)) for ws in bad}
    clean = sorted(in_good)
    common = sorted(clean, key=lambda w: (-in_good[w], w))
    rng = np.random.default_rng(5)
    model, hardest = None, []
    for _ in range(rounds):
        words = sorted((w for w in positive if len(w) > 2), key=lambda w: (-in_bad[w], w))[:EXAMPLES]
        marks = words[: landmarks // 2]
        marks += [w for w in common[:landmarks] if w not in positive][: landmarks - len(marks)]
        spoilt = [v for w in words[: EXAMPLES // SPOILT] for v in _with_letter_inside(w, rng) if v not in in_good]
        count = [min(in_bad[w], 50) for w in words] + [1] * len(spoilt)
        words += spoilt
        others = hardest + [clean[i] for i in rng.permutation(len(clean))[:EXAMPLES]]
        values, vectors = np.linalg.eigh(kernel(marks, marks).astype(float))
        whiten = vectors / np.sqrt(np.maximum(values, 1e-3))
        x = np.hstack([kernel(words + others, marks) @ whiten, np.ones((len(words) + len(others), 1))])
        weight = np.array(count + [1] * len(others), float)
        w = _separator(x, np.array([1.0] * len(words) + [-1.0] * len(others)), weight)
        per_mark, table = whiten @ w[:-1], np.zeros(LETTERS**SUBSEQUENCE)
        for part, same in _by_length(marks):
            ids, weights = _features(same)
            np.add.at(table, ids, weights * per_mark[part][:, None])
        model = ToxicityModel(table.astype(np.float32), -float(w[-1]), SCALE)
        margins = model.word_margins(clean)
        hardest = [clean[i] for i in np.argsort(-margins, kind="stable")[: EXAMPLES // 2]]
        confirmed = positive & {v for v, m in zip(words, model.word_margins(words), strict=True) if m > model.cut}
        positive = confirmed | {_worst_word(model, new) for ws in bad if not ws & confirmed and (new := ws - in_good.keys())}
    bad, good = ([words_of(t) | joined_words_of(t) for t in group] for group in chosen)
    hidden = [{_with_letter_inside(w, rng)[0] if w in positive and len(w) > 2 else w for w in ws} for ws in bad]
    toxic_texts, clean_texts = model.evidence(bad + hidden), model.evidence(good)
    model.blend = _blend(toxic_texts, clean_texts)
    model.cut = _best_cut(toxic_texts @ model.blend, clean_texts @ model.blend)
    return model


def _blend(bad: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Weights of the evidence that tell toxic from clean texts; a more toxic word never lowers a score."""
    x = np.concatenate([bad, good])
    spread = np.maximum(x.std(0), 0.1)
    x = (x - x.mean(0)) / spread
    y = np.repeat([1.0, -1.0], [len(bad), len(good)])
    used = np.arange(x.shape[1])
    while True:
        w = _separator(np.column_stack([x[:, used], np.ones(len(x))]), y, np.ones(len(x)))[:-1]
        wrong = (w < 0) & (used < TOP_WORDS)
        if not wrong.any():
            break
        used = used[~wrong]
    out = np.zeros(x.shape[1])
    out[used] = w / spread[used]
    return out


def _beginnings(word: str) -> set[str]:
    """The word's first letters, from SUBSEQUENCE up to twice as many, and the word itself."""
    return {word[:n] for n in range(SUBSEQUENCE, 2 * SUBSEQUENCE + 1)} | {word}


def _toxic_stems(bad: list[set[str]], good: list[set[str]]) -> set[str]:
    """Beginnings of words that stand in far more toxic texts than clean ones, beyond chance.

    An insult comes with many endings, each of them rare. Among very many
    beginnings some stand in several toxic texts by chance alone, so the
    evidence asked for grows with their number.
    """
    in_bad = Counter(b for ws in bad for b in set().union(*map(_beginnings, ws)) if len(b) > 2)
    enough = math.log(len(in_bad) + 1) + 2
    seen = {b for b, n in in_bad.items() if n > 2}
    in_good = Counter(b for ws in good for b in seen & set().union(*map(_beginnings, ws)))
    stems = set()
    for b in seen:
        n, expected = in_bad[b], len(bad) * (in_good[b] + 0.5) / (len(good) + 1)
        # Minus the log of the chance of so many, by Poisson's law.
        if n >= 10 * expected and n * math.log(n / expected) - (n - expected) >= enough:
            stems.add(b)
    return stems


def _with_letter_inside(word: str, rng: np.random.Generator) -> list[str]:
    """Copies of ``word`` with one more letter at a random inner place."""
    places = rng.integers(1, len(word), SPOILT)
    return [word[:at] + chr(ord("a") + letter) + word[at:] for at, letter in zip(places, rng.integers(0, 26, SPOILT))]


def _worst_word(model: ToxicityModel, words: set[str]) -> str:
    ordered = sorted(words)
    return ordered[int(model.word_margins(ordered).argmax())]


def _separator(x: np.ndarray, y: np.ndarray, count: np.ndarray, cost: float = 1_000.0, steps: int = 1_000) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, both classes weighted equally.

    Accelerated gradient descent; ``count`` says how often each example occurs.
    """
    share = count * np.where(y > 0, 0.5 / count[y > 0].sum(), 0.5 / max(count[y < 0].sum(), 1))
    w, last = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    rate = 1 / (1 + 2 * cost * np.linalg.eigvalsh(x.T @ (share[:, None] * x))[-1])
    for step in range(steps):
        ahead = w + step / (step + 3) * (w - last)
        slack = np.maximum(0, 1 - y * (x @ ahead))
        last, w = w, ahead - rate * (ahead - 2 * cost * x.T @ (share * y * slack))
    return w


def _best_cut(bad: np.ndarray, good: np.ndarray) -> float:
    """The cut with the least harm, in the middle of the gap it lies in.

    A blamed clean text counts as much as BLAME missed toxic ones, by the
    shares of their classes.
    """
    values = np.unique(np.concatenate([bad, good]))
    middles = (values[1:] + values[:-1]) / 2 if len(values) > 1 else values
    missed = np.searchsorted(np.sort(bad), middles) / len(bad)
    blamed = 1 - np.searchsorted(np.sort(good), middles) / len(good)
    errors = missed + BLAME * blamed
    best = np.flatnonzero(errors <= errors.min() + 1e-12)
    widths = np.diff(values)[best] if len(values) > 1 else np.ones(1)
    return float(middles[best[widths.argmax()]])


def train_on(docs: DataFrame, labels: DataFrame, texts_per_class: int = TEXTS_PER_CLASS) -> ToxicityModel | None:
    """A model from up to ``texts_per_class`` texts of each class outside the held-out fold.

    The rows are chosen by a hash of the id. Only their ids are broadcast.
    Texts longer than ``TRAINING_CHARS`` are scored like any other, but
    teach nothing.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & (id_remainder("doc_id", FOLDS) != HELD_OUT_FOLD))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = [
        usable.where(F.col("toxic") == label).select("doc_id", "toxic").orderBy(*order).limit(texts_per_class)
        for label in (0, 1)
    ]
    picked = F.broadcast(chosen[0].union(chosen[1]))
    rows = docs.select("doc_id", "text").join(picked, "doc_id").where(F.length("text").between(1, TRAINING_CHARS)).toPandas()
    rows = rows.sort_values("doc_id")
    return train(rows["text"].tolist(), rows["toxic"].tolist())


def score_texts(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """(doc_id, score) for every row of ``docs`` (doc_id, text), from the text alone.

    Null and empty texts score as texts without a toxic word; without a
    model every score is 0. Other columns are ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1_000):
                rows = batch.iloc[start : start + 1_000]
                scores = model.scores(rows["text"].tolist()) if model else np.zeros(len(rows))
                yield pd.DataFrame({"doc_id": rows["doc_id"], "score": scores})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, score double")


def without_toxic_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the model, trained on ``labels``, doesn't call toxic.

    Each row is judged by its own text, whether or not its id is null or repeated.
    """
    model = train_on(docs, labels)
    if model is None:
        return docs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1_000):
                rows = batch.slice(start, 1_000)
                yield rows.filter(pa.array(model.scores(rows["text"].to_pylist()) < 0.5))

    return docs.mapInArrow(run, docs.schema)


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; one fold of the documents is kept out of the training."""
    docs = documents(spark, root)
    scored = score_texts(docs, train_on(docs, read_table(spark, root, "labels")))
    return scored.select(
        "doc_id",
        (id_remainder("doc_id", FOLDS) == HELD_OUT_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
