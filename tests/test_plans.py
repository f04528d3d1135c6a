"""Plan shapes: no cartesian products, no Python stages in the native path, one exchange per extraction."""

import pytest

from mentionflow import queries as q


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


NATIVE = ["extract_instances", "regex_doc_filter", "match_documents", "rule_overlaps", "funnel_counts",
          "keyword_hit_counts", "mentions_by_template", "assign_row_ids", "softmax_scores", "compare_models"]


@pytest.mark.parametrize("name", NATIVE)
def test_no_cartesian_product_or_python(spark, sf001, name):
    plan = plan_of(getattr(q, name)(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                "MapInPandas", "FlatMapGroupsInPandas"):
        assert bad not in plan, (name, bad)


def test_extraction_has_one_exchange_and_no_join(spark, sf001):
    plan = plan_of(q.extract_instances(spark, sf001))
    assert plan.count("Exchange") == 1
    assert "Join" not in plan


def test_range_predicate_reaches_the_scan(spark, sf001):
    plan = plan_of(q.cohort_range_read(spark, sf001))
    assert "PushedFilters: [IsNotNull(row_id), GreaterThanOrEqual(row_id,1), LessThan(row_id,10001)" in plan
