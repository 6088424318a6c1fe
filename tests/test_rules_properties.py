"""Decision rules and formats against plain-Python definitions on generated values."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerwatch.functions import decisions as D
from ledgerwatch.functions import formats

PROBS = st.one_of(
    st.floats(min_value=0.0, max_value=1.0, allow_nan=False),
    st.sampled_from([0.0, 0.2, 0.29, 0.6999, 0.7, 0.8, 0.899, 0.9, 1.0, 0.7 - 1e-16, 0.1 + 0.2]),
)


def _level(score):
    return "CRITICAL" if score >= 90 else "HIGH" if score >= 80 else "MEDIUM" if score >= 70 else "LOW"


def _band(score):
    for label, _, upper in D.RISK_BANDS:
        if upper is None or score < upper:
            return label
    raise AssertionError


@settings(max_examples=5, deadline=None)
@given(st.lists(PROBS, min_size=1, max_size=200), st.sampled_from([0.5, 0.7, 0.65]))
def test_rules_match_python(spark, probs, threshold):
    df = spark.createDataFrame([(p,) for p in probs], "p double")
    score = D.risk_score("p")
    got = df.select("p", score.alias("s"), D.status("p", threshold).alias("st"), D.reason("p", threshold).alias("r"),
                    D.alert_level(score).alias("lvl"), D.risk_band(score).alias("band")).collect()
    for row in got:
        p = row["p"]
        s = math.floor(p * 100.0)
        assert row["s"] == s
        assert row["st"] == ("REJECTED" if p >= threshold else "APPROVED")
        assert row["r"] == ("HIGH_FRAUD_PROBABILITY" if p >= threshold else "LOW_RISK")
        assert row["lvl"] == _level(s)
        assert row["band"] == _band(s)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=-50, max_value=150), min_size=1, max_size=100))
def test_bands_cover_every_score(spark, scores):
    df = spark.createDataFrame([(s,) for s in scores], "s int")
    got = [r[0] for r in df.select(D.risk_band("s")).collect()]
    assert got == [_band(s) for s in scores]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.decimals(min_value=-10**7, max_value=10**7, places=2, allow_nan=False, allow_infinity=False),
                min_size=1, max_size=50))
def test_money_matches_python_format(spark, amounts):
    values = [float(a) for a in amounts]
    df = spark.createDataFrame([(v,) for v in values], "a double")
    got = [r[0] for r in df.select(formats.money("a")).collect()]
    assert got == [f"${v:,.2f}" for v in values]
