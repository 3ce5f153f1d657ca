"""Physical plans stay JVM-side, prune columns and never build Cartesian products."""

import pytest

from cardwatch.plans import files, text, travel


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "report",
    [travel.impossible_travel_report, travel.score_pairs_report, travel.card_alert_summary_report,
     travel.same_minute_distant_pairs_report, files.load_transactions_report, text.frequent_word_chars_report],
)
def test_no_python_and_no_cartesian(spark, data_root, report):
    plan = _plan(report(spark, f"{data_root}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_registry_is_broadcast_and_columns_pruned(spark, data_root):
    df = travel.impossible_travel_report(spark, f"{data_root}/sf0.001")
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan
    assert "arrival_time" not in df._jdf.queryExecution().executedPlan().toString().split("ReadSchema")[1].split("\n")[0]
