"""Decision rules as Column expressions.

The detector scores each event with a fraud probability ``p`` and derives
everything else from it: an integer risk score, an approve/reject decision
with its reason, an alert severity and a display risk band.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_THRESHOLD = 0.70

APPROVED = "APPROVED"
REJECTED = "REJECTED"
REASON_LOW = "LOW_RISK"
REASON_HIGH = "HIGH_FRAUD_PROBABILITY"

# Alert severities by minimum risk score, highest first; below 70 is LOW.
ALERT_LEVELS = [(90, "CRITICAL"), (80, "HIGH"), (70, "MEDIUM")]
ALERT_LOW = "LOW"

# Risk bands: (label, order, exclusive upper bound of the score); the last
# band is open-ended.
RISK_BANDS = [
    ("0-20", 1, 20),
    ("20-40", 2, 40),
    ("40-60", 3, 60),
    ("60-80", 4, 80),
    ("80-90", 5, 90),
    ("90-100", 6, None),
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def usable_probability(p: Column | str) -> Column:
    """True when the probability is present and a number."""
    p = _col(p)
    return p.isNotNull() & ~F.isnan(p)


def risk_score(p: Column | str) -> Column:
    """Probability times 100, truncated to an integer (0.29 gives 28)."""
    p = _col(p)
    return F.when(usable_probability(p), F.floor(p * F.lit(100.0))).cast("int")


def is_rejected(p: Column | str, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """The live rule: reject when ``p >= threshold`` (on p, never the score)."""
    return _col(p) >= F.lit(float(threshold))


def status(p: Column | str, threshold: float = DEFAULT_THRESHOLD) -> Column:
    return F.when(is_rejected(p, threshold), F.lit(REJECTED)).otherwise(F.lit(APPROVED))


def reason(p: Column | str, threshold: float = DEFAULT_THRESHOLD) -> Column:
    return F.when(is_rejected(p, threshold), F.lit(REASON_HIGH)).otherwise(F.lit(REASON_LOW))


def alert_level(score: Column | str) -> Column:
    """Severity from the risk score, independent of the reject threshold."""
    score = _col(score)
    expr = None
    for bound, label in ALERT_LEVELS:
        expr = (F.when(score >= bound, F.lit(label)) if expr is None
                else expr.when(score >= bound, F.lit(label)))
    return expr.otherwise(F.lit(ALERT_LOW))


def risk_band(score: Column | str) -> Column:
    """Band label of a risk score, by the first bound it falls under."""
    return _band(score, label=True)


def risk_order(score: Column | str) -> Column:
    """Position 1..6 of the score's band."""
    return _band(score, label=False)


def _band(score: Column | str, label: bool) -> Column:
    score = _col(score)
    expr = None
    for name, order, upper in RISK_BANDS:
        value = F.lit(name) if label else F.lit(order)
        if upper is None:
            return expr.otherwise(value)
        expr = F.when(score < upper, value) if expr is None else expr.when(score < upper, value)
    return expr


def normalized_status(raw: Column | str) -> Column:
    """Stored status upper-cased, so 'rejected' counts as REJECTED."""
    return F.upper(_col(raw))


def fixed_rule_probability(v1: Column | str = "V1", v2: Column | str = "V2",
                           v3: Column | str = "V3") -> Column:
    """Closed-form stand-in for a model: ``0.5 + 0.5 z / (1 + |z|)``.

    ``z = 4 * (((V1 + V2) + V3) - 3)``, in double. It lets the whole
    scoring path run and be checked without a trained model.
    """
    z = F.lit(4.0) * (((_col(v1) + _col(v2)) + _col(v3)) - F.lit(3.0))
    return F.lit(0.5) + F.lit(0.5) * z / (F.lit(1.0) + F.abs(z))


def with_decisions(df, p: str = "fraud_probability", threshold: float = DEFAULT_THRESHOLD):
    """Add ``risk_score``, ``status`` and ``reason`` from probability column ``p``."""
    return df.withColumns(
        {
            "risk_score": risk_score(p),
            "status": status(p, threshold),
            "reason": reason(p, threshold),
        }
    )
