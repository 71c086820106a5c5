"""Physical-plan checks: work stays in the JVM where it can, filters reach the scan."""

from playlens.plans import encoding, evaluation, recommendations

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_encoding_plan_has_no_python(spark, sf001):
    plan = _plan(encoding.encode_plays_skip(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "BroadcastHashJoin" in plan


def test_top_k_pushes_model_filter_and_avoids_pair_joins(spark, sf001):
    df = recommendations.factor_top_k(spark, sf001)
    plan = _plan(df)
    assert "EqualTo(model_name,als_0_40_21)" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "MapInArrow" in plan


def test_metric_stage_has_no_python_beyond_scoring(spark, sf001):
    plan = _plan(evaluation.mean_average_precision(spark, sf001))
    assert plan.count("MapInArrow") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
