"""Model-quality metrics over any (label, probability) table.

Inputs are rows whose label is 0 or 1 and whose probability is present and
a number; rows stored twice count twice. Counts at fixed cuts are single
passes of conditional counts (one partial aggregate per partition, no
join); curve metrics first group rows by distinct probability, which turns
any hot probability value into one row, then accumulate over the sorted
distinct values with range-partitioned running totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions import decisions as D
from ledgerwatch.operators.ordering import running_totals
from ledgerwatch.sources import tables as T

EVAL_CUT = 0.5  # the classifier's default cut: predicted 1 when p > 0.5
SWEEP_STEPS = 20  # cuts k/20 for k = 0..20
RECALL_TARGET = 0.8


def labelled_probabilities(df: DataFrame, p: str = "fraud_probability", label: str = "Class") -> DataFrame:
    """(label, p) rows with label 0 or 1 and a usable probability."""
    return df.where(F.col(label).isin(0, 1) & D.usable_probability(p)).select(
        F.col(label).cast("int").alias("label"), F.col(p).cast("double").alias("p")
    )


def _predicted(p: Column, cut: float, inclusive: bool) -> Column:
    return p >= F.lit(float(cut)) if inclusive else p > F.lit(float(cut))


def predicted_label(p: Column | str, cut: float = EVAL_CUT, inclusive: bool = False) -> Column:
    """Hard label: 1 when ``p > cut`` (the classifier's default), or ``p >= cut`` if inclusive."""
    p = F.col(p) if isinstance(p, str) else p
    return _predicted(p, cut, inclusive).cast("int")


def confusion_counts(lp: DataFrame, cut: float = EVAL_CUT, inclusive: bool = False) -> DataFrame:
    """One row: tn, fp, fn, tp at ``cut`` (``p > cut``, or ``p >= cut`` if inclusive)."""
    pred = _predicted(F.col("p"), cut, inclusive)
    pos = F.col("label") == 1
    return lp.agg(
        F.count_if(~pos & ~pred).alias("tn"),
        F.count_if(~pos & pred).alias("fp"),
        F.count_if(pos & ~pred).alias("fn"),
        F.count_if(pos & pred).alias("tp"),
    )


def confusion_matrix(lp: DataFrame, cut: float = EVAL_CUT, inclusive: bool = False) -> DataFrame:
    """Always four rows (actual, predicted, count)."""
    return confusion_counts(lp, cut, inclusive).select(
        F.expr("stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (actual, predicted, count)")
    )


_LP_SQL = """
SELECT Class AS label, fraud_probability AS p FROM scored_transactions
WHERE Class IN (0, 1) AND fraud_probability IS NOT NULL AND NOT isnan(fraud_probability)
"""

CONFUSION_MATRIX_SQL = f"""
WITH d AS ({_LP_SQL}),
cells(actual, predicted) AS (VALUES (0, 0), (0, 1), (1, 0), (1, 1))
SELECT c.actual, c.predicted,
       (SELECT count(*) FROM d WHERE d.label = c.actual
          AND (CASE WHEN d.p > 0.5 THEN 1 ELSE 0 END) = c.predicted) AS count
FROM cells c
"""


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return _ratio(F.lit(2.0) * p * r, p + r)


def classification_report(lp: DataFrame, cut: float = EVAL_CUT, inclusive: bool = False) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted means.

    Undefined ratios are 0. The accuracy row carries accuracy as ``f1`` and
    leaves precision and recall null.
    """
    c = confusion_counts(lp, cut, inclusive)
    tn, fp, fn, tp = (F.col(x) for x in ("tn", "fp", "fn", "tp"))
    metrics = c.select(
        _ratio(tn, tn + fn).alias("p0"),
        _ratio(tn, tn + fp).alias("r0"),
        (tn + fp).alias("s0"),
        _ratio(tp, tp + fp).alias("p1"),
        _ratio(tp, tp + fn).alias("r1"),
        (tp + fn).alias("s1"),
        (tn + fp + fn + tp).alias("n"),
        _ratio(tp + tn, tn + fp + fn + tp).alias("acc"),
    ).withColumns({"f0": _f1(F.col("p0"), F.col("r0")), "f1": _f1(F.col("p1"), F.col("r1"))})

    def w(a: str, b: str) -> Column:
        return _ratio(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("n"))

    def row(label: str, precision: Column, recall: Column, f1: Column, support: Column) -> Column:
        return F.struct(
            F.lit(label).alias("label"),
            precision.cast("double").alias("precision"),
            recall.cast("double").alias("recall"),
            f1.cast("double").alias("f1"),
            support.cast("long").alias("support"),
        )

    c_ = F.col
    none = F.lit(None)
    rows = metrics.select(
        F.array(
            row("0", c_("p0"), c_("r0"), c_("f0"), c_("s0")),
            row("1", c_("p1"), c_("r1"), c_("f1"), c_("s1")),
            row("accuracy", none, none, c_("acc"), c_("n")),
            row("macro avg", (c_("p0") + c_("p1")) / 2, (c_("r0") + c_("r1")) / 2,
                (c_("f0") + c_("f1")) / 2, c_("n")),
            row("weighted avg", w("p0", "p1"), w("r0", "r1"), w("f0", "f1"), c_("n")),
        ).alias("rows")
    )
    return rows.select(F.inline("rows"))


CLASSIFICATION_REPORT_SQL = f"""
WITH d AS ({_LP_SQL}),
c AS (
  SELECT count(*) FILTER (WHERE label = 0 AND NOT p > 0.5) AS tn,
         count(*) FILTER (WHERE label = 0 AND p > 0.5) AS fp,
         count(*) FILTER (WHERE label = 1 AND NOT p > 0.5) AS fn,
         count(*) FILTER (WHERE label = 1 AND p > 0.5) AS tp
  FROM d),
m AS (
  SELECT CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0,
         CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0,
         tn + fp AS s0,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1,
         tp + fn AS s1,
         tn + fp + fn + tp AS n,
         CASE WHEN tn + fp + fn + tp = 0 THEN 0.0 ELSE (tp + tn) / (tn + fp + fn + tp) END AS acc
  FROM c),
f AS (
  SELECT *, CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
            CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1
  FROM m)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, acc, n FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT 'weighted avg',
  CASE WHEN n = 0 THEN 0.0 ELSE (p0 * s0 + p1 * s1) / n END,
  CASE WHEN n = 0 THEN 0.0 ELSE (r0 * s0 + r1 * s1) / n END,
  CASE WHEN n = 0 THEN 0.0 ELSE (f0 * s0 + f1 * s1) / n END, n FROM f
"""


def _distinct_scores(lp: DataFrame) -> DataFrame:
    return lp.groupBy("p").agg(
        F.count_if(F.col("label") == 1).alias("pos"),
        F.count_if(F.col("label") == 0).alias("neg"),
    )


def roc_auc(lp: DataFrame) -> DataFrame:
    """Exact ROC-AUC with ties counting half: one row (positives, negatives, roc_auc).

    ``sum over distinct p of pos(p) * (negatives below p + neg(p) / 2)``,
    divided by ``positives * negatives``; null when either count is 0.
    """
    acc = running_totals(_distinct_scores(lp), ["p"], sums=["neg"])
    agg = acc.agg(
        F.coalesce(F.sum("pos"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("long").alias("negatives"),
        F.sum(F.col("pos").cast("double") * (F.col("neg_before") + F.col("neg") / F.lit(2.0))).alias("_num"),
    )
    both = (F.col("positives") > 0) & (F.col("negatives") > 0)
    return agg.select(
        "positives",
        "negatives",
        F.when(both, F.col("_num") / (F.col("positives").cast("double") * F.col("negatives"))).alias("roc_auc"),
    )


# Rank form: each positive scores the negatives below it, plus half the ties.
ROC_AUC_EXACT_SQL = f"""
WITH d AS ({_LP_SQL}),
g AS (
  SELECT p, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM d GROUP BY p),
c AS (
  SELECT pos, neg,
         coalesce(sum(neg) OVER (ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM g),
t AS (SELECT coalesce(sum(pos), 0) AS positives, coalesce(sum(neg), 0) AS negatives,
             sum(pos * (below + neg / 2.0)) AS num FROM c)
SELECT positives::BIGINT AS positives, negatives::BIGINT AS negatives,
       CASE WHEN positives = 0 OR negatives = 0 THEN NULL ELSE num / (positives * negatives) END AS roc_auc
FROM t
"""


def roc_curve(lp: DataFrame) -> DataFrame:
    """One row per distinct p = v: rows at or above v by class, and the rates."""
    dist = _distinct_scores(lp).withColumn("_desc", -F.col("p"))
    acc = running_totals(dist, ["_desc"], sums=["pos", "neg"], inclusive=True, suffix="_at_or_above",
                         with_totals=True)
    return acc.select(
        F.col("p").alias("threshold"),
        F.col("pos_at_or_above").cast("long").alias("tp"),
        F.col("neg_at_or_above").cast("long").alias("fp"),
        F.try_divide(F.col("pos_at_or_above").cast("double"), F.col("pos_total")).alias("tpr"),
        F.try_divide(F.col("neg_at_or_above").cast("double"), F.col("neg_total")).alias("fpr"),
    )


ROC_CURVE_POINTS_SQL = f"""
WITH d AS ({_LP_SQL}),
g AS (
  SELECT p, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM d GROUP BY p),
c AS (
  SELECT p, sum(pos) OVER (ORDER BY p DESC) AS tp, sum(neg) OVER (ORDER BY p DESC) AS fp,
         sum(pos) OVER () AS np, sum(neg) OVER () AS nn
  FROM g)
SELECT p AS threshold, tp::BIGINT AS tp, fp::BIGINT AS fp,
       CASE WHEN np = 0 THEN NULL ELSE tp / np END AS tpr,
       CASE WHEN nn = 0 THEN NULL ELSE fp / nn END AS fpr
FROM c
"""


def choose_threshold_for_recall(lp: DataFrame, target: float = RECALL_TARGET) -> DataFrame:
    """The largest distinct p whose recall (p >= cut) still reaches ``target``."""
    curve = roc_curve(lp).where(F.col("tpr") >= F.lit(float(target)))
    best = curve.orderBy(F.desc("threshold")).limit(1)
    return best.select(
        F.col("threshold").alias("cut"),
        "tp",
        "fp",
        F.col("tpr").alias("recall"),
        _ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
    )


CHOOSE_THRESHOLD_FOR_RECALL_SQL = f"""
WITH r AS ({ROC_CURVE_POINTS_SQL})
SELECT threshold AS cut, tp, fp, tpr AS recall,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision
FROM r WHERE tpr >= 0.8 ORDER BY threshold DESC LIMIT 1
"""


def threshold_sweep(lp: DataFrame, steps: int = SWEEP_STEPS) -> DataFrame:
    """Confusion counts and rates at cuts k/steps, k = 0..steps (p >= cut).

    One pass of 2 x (steps + 1) conditional counts, then an unpivot into
    ``steps + 1`` rows; always that many rows.
    """
    pos = F.col("label") == 1
    counts = []
    for k in range(steps + 1):
        at_or_above = F.col("p") >= F.lit(k / steps)
        counts += [F.count_if(pos & at_or_above).alias(f"tp{k}"), F.count_if(~pos & at_or_above).alias(f"fp{k}")]
    agg = lp.agg(F.count_if(pos).alias("np"), F.count_if(~pos).alias("nn"), *counts)
    entries = ", ".join(f"CAST({k / steps!r} AS DOUBLE), tp{k}, fp{k}" for k in range(steps + 1))
    long = agg.select("np", "nn", F.expr(f"stack({steps + 1}, {entries}) AS (cut, tp, fp)"))
    tp, fp = F.col("tp"), F.col("fp")
    fn, tn = F.col("np") - tp, F.col("nn") - fp
    precision, recall = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    return long.select(
        "cut", "tp", "fp", fn.alias("fn"), tn.alias("tn"),
        precision.alias("precision"), recall.alias("recall"), _f1(precision, recall).alias("f1"),
    )


THRESHOLD_SWEEP_SQL = f"""
WITH d AS ({_LP_SQL}),
cuts AS (SELECT k / 20.0 AS cut FROM range(21) t(k)),
c AS (
  SELECT cut,
         (SELECT count(*) FROM d WHERE label = 1 AND p >= cut) AS tp,
         (SELECT count(*) FROM d WHERE label = 0 AND p >= cut) AS fp,
         (SELECT count(*) FROM d WHERE label = 1 AND NOT p >= cut) AS fn,
         (SELECT count(*) FROM d WHERE label = 0 AND NOT p >= cut) AS tn
  FROM cuts),
m AS (
  SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
            CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
  FROM c)
SELECT cut, tp, fp, fn, tn, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM m
"""


def probability_calibration(lp: DataFrame, bins: int = 10) -> DataFrame:
    """Reliability table: per tenth of p in [0, 1], rows, mean p and fraud rate."""
    p = F.col("p")
    inside = lp.where((p >= 0.0) & (p <= 1.0))
    b = F.least(F.floor(p * F.lit(float(bins))), F.lit(bins - 1)).cast("int")
    return inside.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("p").alias("mean_probability"),
        F.avg(F.col("label").cast("double")).alias("fraud_rate"),
    )


PROBABILITY_CALIBRATION_SQL = f"""
WITH d AS ({_LP_SQL})
SELECT least(floor(p * 10), 9)::INTEGER AS bin, count(*) AS rows,
       avg(p) AS mean_probability, avg(label::DOUBLE) AS fraud_rate
FROM d WHERE p >= 0 AND p <= 1 GROUP BY 1
"""


# --------------------------------------------------------------------------
# Jobs over the stored transactions


def _stored(spark, root: str) -> DataFrame:
    return labelled_probabilities(T.read_scored(spark, root))


def run_confusion_matrix_at_cut(spark, root: str) -> DataFrame:
    return confusion_matrix(_stored(spark, root))


def run_classification_report_at_cut(spark, root: str) -> DataFrame:
    return classification_report(_stored(spark, root))


def run_roc_auc_exact(spark, root: str) -> DataFrame:
    return roc_auc(_stored(spark, root))


def run_roc_curve_points(spark, root: str) -> DataFrame:
    return roc_curve(_stored(spark, root))


def run_choose_threshold_for_recall(spark, root: str) -> DataFrame:
    return choose_threshold_for_recall(_stored(spark, root))


def run_threshold_sweep(spark, root: str) -> DataFrame:
    return threshold_sweep(_stored(spark, root))


def run_probability_calibration(spark, root: str) -> DataFrame:
    return probability_calibration(_stored(spark, root))
