"""Secret scanning with Spark's own functions: known formats plus sliding-window entropy.

Three patterns find secrets of a known form. Beside them, long runs of key
characters are candidates; a window slides over each one, and the Shannon
entropy of the characters inside is kept current by adding the entering
character to a table of counts and taking the leaving one out. A window
whose entropy reaches the limit of the candidate's character class marks a
span, unless the candidate matches an allow-list pattern.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.tables import documents

ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX_KEY = r"[0-9a-f]{32,}"
MIN_ASSIGNED_CHARS = 8

CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
# Least entropy in bits of a window, per character class of the whole candidate.
ENTROPY_LIMITS = [(r"^[0-9a-f]+$", 3.0), (r"^[A-Za-z0-9]+$", 3.6), (r"", 3.8)]
# A capital within a word that starts no word of its own, three times over: random letters, not names.
MIXED_CASE = r"(?:.*?[a-z][A-Z](?![a-z]{2})){3}"
# Candidates that are no secrets: words, numbers, dates and paths, UUIDs, documented sample keys.
ALLOWED = [
    rf"^(?!{MIXED_CASE})[A-Za-z+/_=-]+$",
    r"^[0-9+/_=-]+$",
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"EXAMPLE",
]

KINDS = ["assign", "access", "hex", "entropy"]
_SPANS = "array<struct<start:int,rank:int,end:int>>"


def _no_spans() -> Column:
    return F.array().cast(_SPANS)


def _matches(text: Column, pattern: str, kind: str, group: int = 0, least: int = 0) -> Column:
    """Spans of the pattern's matches whose ``group`` has ``least`` characters or more.

    The text between matches comes from a split by the same pattern; adding
    up the lengths of both gives each match's position in code points.
    """
    regex = F.lit(pattern)
    found = F.regexp_extract_all(text, regex, F.lit(0))
    parts = F.arrays_zip(
        found.alias("whole"),
        F.regexp_extract_all(text, regex, F.lit(group)).alias("part"),
        F.slice(F.split(text, pattern, -1), 1, F.size(found)).alias("before"),
    )

    def step(state: Column, match: Column) -> Column:
        start = state["at"] + F.length(match["before"])
        end = start + F.length(match["whole"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"))
        kept = F.when(F.length(match["part"]) >= least, F.concat(state["spans"], F.array(span)))
        return F.struct(end.alias("at"), kept.otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), _no_spans().alias("spans"))
    walked = F.aggregate(parts, start, step, lambda state: state["spans"])
    return F.when(text.rlike(pattern), walked).otherwise(_no_spans())


def _hot_range(candidate: Column, limit: Column) -> Column:
    """(first, last): where the high-entropy windows of one candidate begin and end; last is 0 without any.

    With c log2(c) summed over the window's character counts as ``s``, the
    entropy is log2(WINDOW) - s / WINDOW. Only the two characters that enter
    and leave change ``s``.
    """
    weights = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(WINDOW + 1)])
    codes = F.transform(F.filter(F.split(candidate, ""), lambda c: c != ""), lambda c: F.ascii(c) - 42)

    def step(state: Column, i: Column) -> Column:
        enters = F.element_at(state["codes"], i)
        leaves = F.when(i > WINDOW, F.element_at(state["codes"], F.greatest(i - WINDOW, F.lit(1)))).otherwise(0)
        counts = state["counts"]
        lost = F.when(leaves > 0, F.element_at(counts, F.greatest(leaves, F.lit(1)))).otherwise(0)
        gained = F.element_at(counts, enters)
        change = F.when(
            enters != leaves,
            F.get(weights, gained + 1) - F.get(weights, gained)
            + F.when(lost > 0, F.get(weights, lost - 1) - F.get(weights, lost)).otherwise(0.0),
        ).otherwise(0.0)
        s = state["s"] + change
        hot = (i >= WINDOW) & (math.log2(WINDOW) - s / WINDOW >= limit)
        return F.struct(
            state["codes"].alias("codes"),
            F.transform(
                counts, lambda n, j: n + (j + 1 == enters).cast("int") - (j + 1 == leaves).cast("int")
            ).alias("counts"),
            s.alias("s"),
            F.when(hot & (state["last"] == 0), i - WINDOW).otherwise(state["first"]).alias("first"),
            F.when(hot, i).otherwise(state["last"]).alias("last"),
        )

    start = F.struct(
        codes.alias("codes"),
        F.array_repeat(F.lit(0), 81).alias("counts"),
        F.lit(0.0).alias("s"),
        F.lit(0).alias("first"),
        F.lit(0).alias("last"),
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.length(candidate)), start, step, lambda state: F.struct(state["first"], state["last"])
    )


def _entropy_spans(text: Column) -> Column:
    """High-entropy spans of all candidates in the text."""
    found = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
    parts = F.arrays_zip(
        found.alias("whole"), F.slice(F.split(text, CANDIDATE, -1), 1, F.size(found)).alias("before")
    )

    def step(state: Column, match: Column) -> Column:
        start = state["at"] + F.length(match["before"])
        end = start + F.length(match["whole"])
        allowed = F.lit(False)
        for pattern in ALLOWED:
            allowed = allowed | match["whole"].rlike(pattern)
        limit = F.lit(ENTROPY_LIMITS[-1][1])
        for pattern, bits in reversed(ENTROPY_LIMITS[:-1]):
            limit = F.when(match["whole"].rlike(pattern), F.lit(bits)).otherwise(limit)
        hot = F.when(~allowed, F.transform(F.array(_hot_range(match["whole"], limit)), lambda r: F.struct(
            (start + r["first"]).alias("start"), F.lit(KINDS.index("entropy")).alias("rank"),
            (start + r["last"]).alias("end"), (r["last"] > 0).alias("hot"),
        )))
        kept = F.transform(
            F.filter(hot, lambda r: r["hot"]),
            lambda r: F.struct(r["start"].alias("start"), r["rank"].alias("rank"), r["end"].alias("end")),
        )
        return F.struct(
            end.alias("at"), F.concat(state["spans"], F.coalesce(kept, _no_spans())).alias("spans")
        )

    start = F.struct(F.lit(0).alias("at"), _no_spans().alias("spans"))
    return F.when(text.rlike(CANDIDATE), F.aggregate(parts, start, step, lambda s: s["spans"])).otherwise(_no_spans())


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``base_spans`` and ``secret_spans``, arrays of (start, rank, end).

    Positions are code points, the end exclusive; ``rank`` indexes KINDS.
    Base spans are the matches of the known formats. Secret spans add the
    high-entropy ones that no base span already covers, in order of start and
    rank. A null text counts as empty and has no spans. Columns of ``docs``
    named like the two results are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    base = F.array_sort(
        F.concat(
            _matches(whole, ASSIGNMENT, "assign", group=1, least=MIN_ASSIGNED_CHARS),
            _matches(whole, ACCESS_KEY, "access"),
            _matches(whole, HEX_KEY, "hex"),
        )
    )
    found = docs.withColumns({"base_spans": base, "secret_spans": _entropy_spans(whole)})
    new = F.filter(
        "secret_spans",
        lambda s: ~F.exists("base_spans", lambda b: (b["start"] <= s["start"]) & (b["end"] >= s["end"])),
    )
    return found.withColumn("secret_spans", F.array_sort(F.concat("base_spans", new)))


def span_text(spans: str) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])), ","
    )


def redact(docs: DataFrame, text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; all rows and columns stay.

    Overlapping secrets share one mark. Texts without secrets, nulls
    included, are unchanged.
    """
    found = find_secrets(docs, text)
    whole = F.col(text)

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(whole, state["at"] + 1, span["start"] - state["at"])
        fresh = (span["start"] >= state["at"]) & ((span["start"] > 0) | (state["at"] == 0))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(fresh, F.concat(state["out"], F.array(gap, F.lit(mark)))).otherwise(state["out"]).alias("out"),
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    rest = F.aggregate(
        "secret_spans",
        start,
        step,
        lambda s: F.concat(F.array_join(s["out"], ""), F.substring(whole, s["at"] + 1, F.length(whole))),
    )
    return found.withColumn(text, F.when(F.size("secret_spans") > 0, rest).otherwise(whole)).select(*docs.columns)


def _count_of(kind: str) -> Column:
    """Number of base spans of one kind."""
    rank = KINDS.index(kind)
    # Spark passes a lambda's second parameter the element's position, so the rank can't be one.
    return F.size(F.filter("base_spans", lambda span: span["rank"] == rank)).cast("long")


def scan_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its counts of known secrets and the spans of all secrets found."""
    found = find_secrets(documents(spark, root).select("doc_id", "text")).select(
        "doc_id", "base_spans", "secret_spans"
    )
    return found.select(
        "doc_id",
        *[_count_of(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(span_text("base_spans"), 256).alias("base_sha256"),
        span_text("secret_spans").alias("spans"),
    )
