"""Document fingerprints by winnowing, using Spark's own functions.

Every run of ``gram`` words of a text is hashed. Of each ``window``
neighbouring hashes the smallest is kept, the rightmost of equal ones, with
its place. Two texts that share ``gram + window - 1`` words in a row thus
share at least one kept hash there, though only about ``2 / (window + 1)`` of
all hashes are kept.

Words are lower-cased runs of letters and digits of one script. Every other
visible sign is a word of its own, as is each character of scripts without spaces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.tables import let

GRAM_WORDS = 5
WINDOW_GRAMS = 4
# Latin words come first, since they are the quickest to match.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
WORD = rf"[a-z0-9\u00df-\u024f]+|[\p{{L}}\p{{M}}\p{{N}}&&[^{UNSPACED}]]+|[^\s\p{{Z}}]"


def _upto(count: Column) -> Column:
    """The numbers from 0 to ``count - 1``, and 0 in any case."""
    return F.sequence(F.lit(0), F.greatest(count - 1, F.lit(0)))


def fingerprint(text: Column, gram: int = GRAM_WORDS, window: int = WINDOW_GRAMS) -> Column:
    """Kept hashes of ``text`` as an array of (hash, at), ``at`` counting words from 0, in text order.

    A text shorter than a gram has one hash, of all its words; null counts as
    empty. One with fewer grams than a window keeps the smallest of them.
    """

    def some(array: Column, at: Column, count: int) -> list[Column]:
        return [F.get(array, at + k) for k in range(count)]

    def hashes(words: Column) -> Column:
        return F.transform(_upto(F.size(words) - (gram - 1)), lambda i: F.xxhash64(*some(words, i, gram)))

    def kept(found: Column) -> Column:
        smallest = F.transform(_upto(F.size(found) - (window - 1)), lambda i: F.least(F.get(found, i), *some(found, i, window)))
        places = F.transform(
            smallest,
            lambda low, i: F.coalesce(*[F.when(F.get(found, i + k) == low, i + k) for k in reversed(range(window))]),
        )
        return F.transform(F.array_distinct(places), lambda at: F.struct(F.get(found, at).alias("hash"), at.alias("at")))

    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))
    return let(let(words, hashes), kept)


def likeness(one: Column, other: Column) -> Column:
    """Share of the distinct hashes of two fingerprints that both have, 0 to 1."""
    ours, theirs = one["hash"], other["hash"]
    return F.size(F.array_intersect(ours, theirs)) / F.size(F.array_union(ours, theirs))


def digest(prints: Column) -> Column:
    """SHA-256 of a fingerprint's hashes and places: equal for equal texts."""
    return F.sha2(F.to_json(prints), 256)


def with_fingerprints(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of column ``text`` as column ``name``, replacing one of that name.

    Each row is worked on alone: repeated rows and ids are no special case,
    and an empty table gives an empty one.
    """
    return docs.withColumn(name, fingerprint(F.col(text)))
