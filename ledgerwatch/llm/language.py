"""Language identification with a small convolutional network over bytes.

The network embeds bytes, runs filters of several widths over a fixed-length
window, keeps each filter's largest answer and classifies those with a
softmax. It is trained in numpy on a bounded sample of labelled texts. A
text of any length is cut into windows that cover all of it, and the windows'
log-probabilities are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.tables import documents, id_remainder

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12
EMBEDDING = 8
UNKNOWN = "und"
FOLDS, HELD_OUT_FOLD = 4, 2
# Training texts per language, and windows taken from each; this bounds what reaches the driver.
TEXTS_PER_LANGUAGE = 400
WINDOWS_PER_TEXT = 6
WINDOWS_PER_STEP = 512


def windows(data: bytes) -> np.ndarray:
    """Starts of the windows that cover ``data``; the last one ends with the text."""
    return np.append(np.arange(0, max(len(data) - WINDOW, 0), WINDOW), max(len(data) - WINDOW, 0))


def _window_bytes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of all texts as (windows, WINDOW) bytes, zero-padded, and the text each belongs to."""
    padded = [t.ljust(WINDOW, b"\0") for t in texts]
    starts = [windows(t) for t in padded]
    offsets = np.cumsum([0, *map(len, padded[:-1])])
    joined = np.frombuffer(b"".join(padded), np.uint8)
    places = np.concatenate([s + o for s, o in zip(starts, offsets, strict=True)])
    owners = np.repeat(np.arange(len(texts)), [len(s) for s in starts])
    return np.lib.stride_tricks.sliding_window_view(joined, WINDOW)[places], owners


@dataclass
class ByteNetwork:
    """Weights of the trained network; ``labels`` are the languages it tells apart."""

    labels: list[str]
    embedding: np.ndarray
    filters: dict[int, np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def pair_tables(self) -> list[list[tuple[int, np.ndarray]]]:
        """Per width, the filters' answers to each pair of bytes (or single last byte) at an offset.

        A filter's answer is a sum over its positions, so two positions fold
        into one lookup and applying the network needs no multiplication.
        """
        tables = []
        for width, weights in self.filters.items():
            single = [self.embedding @ weights[k * EMBEDDING : (k + 1) * EMBEDDING] for k in range(width)]
            parts = []
            for k in range(0, width, 2):
                last = single[k + 1] if k + 1 < width else np.zeros_like(single[k])
                parts.append((k, (single[k][:, None] + last[None]).reshape(65_536, -1).astype(np.float32)))
            tables.append(parts)
        return tables

    def window_log_probabilities(self, data: np.ndarray, tables: list[list[tuple[int, np.ndarray]]]) -> np.ndarray:
        """Log-probability of each language for each row of ``data``."""
        out = []
        for start in range(0, len(data), 64):
            rows = np.pad(data[start : start + 64], ((0, 0), (0, 1)))
            pairs = rows[:, :-1].astype(np.int32) * 256 + rows[:, 1:]
            pooled = []
            for width, parts in zip(self.filters, tables, strict=True):
                span = WINDOW - width + 1
                total = parts[0][1].take(pairs[:, :span], axis=0)
                for k, table in parts[1:]:
                    total += table.take(pairs[:, k : k + span], axis=0)
                pooled.append(total.max(1))
            hidden = np.maximum(np.concatenate(pooled, 1) + self.bias, 0)
            out.append(_log_softmax(hidden @ self.out + self.out_bias))
        return np.concatenate(out)


def _log_softmax(scores: np.ndarray) -> np.ndarray:
    scores = scores - scores.max(1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(1, keepdims=True))


def train(texts: list[bytes], labels: list[str], epochs: int = 8, rate: float = 0.01, seed: int = 7) -> ByteNetwork:
    """Fit the network by Adam on windows drawn from the texts."""
    rng = np.random.default_rng(seed)
    names = sorted(set(labels))
    drawn = []
    for text, label in zip(texts, labels, strict=True):
        data = text.ljust(WINDOW, b"\0")
        starts = rng.integers(0, len(data) - WINDOW + 1, min(WINDOWS_PER_TEXT, 1 + len(text) // WINDOW))
        drawn += [(data[s : s + WINDOW], names.index(label)) for s in starts]
    x = np.frombuffer(b"".join(d for d, _ in drawn), np.uint8).reshape(-1, WINDOW)
    y = np.array([n for _, n in drawn])

    hidden = FILTERS * len(WIDTHS)
    p = {"e": rng.normal(0, 0.5, (256, EMBEDDING)), "b": np.zeros(hidden), "c": np.zeros(len(names))}
    p["o"] = rng.normal(0, hidden**-0.5, (hidden, len(names)))
    for w in WIDTHS:
        p[f"w{w}"] = rng.normal(0, (w * EMBEDDING) ** -0.5, (w * EMBEDDING, FILTERS))
    p = {k: v.astype(np.float32) for k, v in p.items()}
    first, second = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    step = 0
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(x)), max(1, len(x) // 64)):
            step += 1
            for k, g in _gradients(p, x[batch], y[batch]).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                p[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return ByteNetwork(names, p["e"], {w: p[f"w{w}"] for w in WIDTHS}, p["b"], p["o"], p["c"])


def _gradients(p: dict[str, np.ndarray], x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean cross-entropy for one batch of windows."""
    n, rows = len(x), np.arange(len(x))[:, None]
    embedded = p["e"][x]
    pooled, best = [], []
    for w in WIDTHS:
        span = WINDOW - w + 1
        answers = sum(embedded[:, k : k + span] @ p[f"w{w}"][k * EMBEDDING : (k + 1) * EMBEDDING] for k in range(w))
        best.append(answers.argmax(1))
        pooled.append(np.take_along_axis(answers, best[-1][:, None], 1)[:, 0])
    raw = np.concatenate(pooled, 1) + p["b"]
    hidden = np.maximum(raw, 0)
    error = np.exp(_log_softmax(hidden @ p["o"] + p["c"]))
    error[np.arange(n), y] -= 1
    error /= n
    back = (error @ p["o"].T) * (raw > 0)
    g = {"o": hidden.T @ error, "c": error.sum(0), "b": back.sum(0), "e": np.zeros_like(p["e"])}
    for i, w in enumerate(WIDTHS):
        # Only the place where a filter answered most strongly passes the gradient on.
        at = best[i]
        d = back[:, i * FILTERS : (i + 1) * FILTERS]
        parts = []
        for k in range(w):
            seen = x[rows, at + k]
            parts.append(np.einsum("nfe,nf->ef", p["e"][seen], d))
            weights = p[f"w{w}"][k * EMBEDDING : (k + 1) * EMBEDDING]
            np.add.at(g["e"], seen, d[:, :, None] * weights.T[None])
        g[f"w{w}"] = np.concatenate(parts)
    return g


def train_on(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> ByteNetwork | None:
    """A network for the languages in ``labelled`` (doc_id, text, lang); None without any usable row.

    About ``texts_per_language`` texts of each language, chosen by a hash of
    the id, reach the driver, each as its drawn windows' worth of characters.
    """
    usable = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    counts = {r["lang"]: r["n"] for r in usable.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(v) for k, n in counts.items() for v in (k, min(1.0, texts_per_language / n))])
    luck = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003.0
    # A stretch from a place that differs by text, so that long texts aren't known by their beginnings alone.
    chars = WINDOWS_PER_TEXT * WINDOW
    start = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.length("text") - chars, F.lit(0)) + 1).cast("int") + 1
    rows = (
        usable.where(luck < F.element_at(share, F.col("lang")))
        .select("doc_id", "lang", F.substring("text", start, F.lit(chars)).alias("part"))
        .toPandas()
        .sort_values("doc_id")
    )
    return train([t.encode() for t in rows["part"]], rows["lang"].tolist())


def identify(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs`` (doc_id, text), from the text alone.

    The score is the probability of the language named. Texts that are null
    or hold no letter, and all texts without a network, are ``und`` with
    score 0. Other columns are ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tables = network.pair_tables() if network else []
        for batch in batches:
            texts = [(t or "") for t in batch["text"]]
            known = [i for i, t in enumerate(texts) if network and any(map(str.isalpha, t))]
            names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            total = np.zeros((len(texts), len(network.labels) if network else 1))
            for start in range(0, len(known), WINDOWS_PER_STEP):
                part = known[start : start + WINDOWS_PER_STEP]
                data, owners = _window_bytes([texts[i].encode() for i in part])
                logs = network.window_log_probabilities(data, tables)
                for k in range(logs.shape[1]):
                    total[part, k] = np.bincount(owners, logs[:, k], len(part)) / np.bincount(owners, minlength=len(part))
            if known:
                sure = np.exp(_log_softmax(total[known]))
                names[known] = np.array(network.labels, object)[sure.argmax(1)]
                scores[known] = sure.max(1)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": names, "score": scores})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, lang_pred string, score double")


def identify_documents(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; one fold of the documents is kept out of the training."""
    docs = documents(spark, root)
    held_out = id_remainder("doc_id", FOLDS) == HELD_OUT_FOLD
    network = train_on(docs.where(~held_out))
    return identify(docs, network).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
