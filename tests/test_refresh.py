"""One monitoring refresh carries every panel, consistent with the panel queries."""

from __future__ import annotations

from ledgerwatch.operators import monitoring as M
from ledgerwatch.plans import refresh as R
from tests.conftest import data_dir


def test_refresh_panels(spark):
    root = data_dir("odd")
    rows = R.run_monitoring_refresh(spark, root).collect()
    panels = {}
    for r in rows:
        panels.setdefault(r["panel"], []).append(r)
    assert set(panels) == {"kpi", "status_shares", "risk_distribution", "count_series", "volume_series",
                           "series_peak", "recent_transactions", "recent_alerts"}
    kpi = M.run_kpi_summary(spark, root).first()
    by_label = {r["label"]: r["value"] for r in panels["kpi"]}
    assert by_label["Total transactions"] == f"{kpi['total_transactions']:,}"
    assert by_label["Rejected"] == f"{kpi['rejected_count']:,}"
    bands = [r["count"] for r in M.run_risk_distribution(spark, root).collect()]
    assert [int(r["value"].replace(",", "")) for r in sorted(panels["risk_distribution"],
                                                             key=lambda r: r["position"])] == bands
    assert len(panels["count_series"]) == M.run_count_series(spark, root).count()
    assert len(panels["recent_transactions"]) == 12
    peak = M.run_series_peak(spark, root).first()["peak"]
    assert panels["series_peak"][0]["value"] == f"{peak:,}"


def test_display_formats(spark):
    from ledgerwatch.functions import formats

    df = spark.createDataFrame([(0.125,), (2.675,), (1234567.891,), (-5.5,)], "a double")
    assert [r[0] for r in df.select(formats.money("a")).collect()] == ["$0.12", "$2.67", "$1,234,567.89", "$-5.50"]
    p = spark.createDataFrame([(0.1234,)], "p double")
    assert p.select(formats.probability("p")).first()[0] == "12.34%"
