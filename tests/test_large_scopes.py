"""Measures with long code ranges: their codes stay spread over tasks. All measures and codes are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from dutyframe.operators import measures as ms

MEASURE = "id string, partners string, start_date string, end_date string, program string, effect string, rate_type string, " \
          "rate_value string, hs_revision string, hs_scope_1 string, hs_scope_2 string"


def measure(spark, scope):
    return spark.createDataFrame([("m1", "Aland", "2018-01-01", None, "steel", "adjust", "adval", "0.1", "HS2017", scope, None)], MEASURE)


def broadcast_parts(plan: str) -> list[str]:
    """What lies below each broadcast of a plan in tree form."""
    lines = plan.splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    parts = []
    for i, line in enumerate(lines):
        if "BroadcastExchange" in line:
            end = next((j for j in range(i + 1, len(lines)) if depth[j] <= depth[i]), len(lines))
            parts.append("\n".join(lines[i:end]))
    return parts


def test_expanded_codes_are_never_broadcast(spark):
    tree = spark.createDataFrame([("HS2017", "010121", "01012100")], "vintage string, hs6 string, hts8 string")
    links = spark.createDataFrame([("HS2017", "HS2012", "010121", "010121")], "from_vintage string, to_vintage string, hs6_from string, hs6_to string")
    found = ms.anchored_scopes(measure(spark, "hs6: 010000-019999"), tree, links)
    assert [r.hts8 for r in found.collect()] == ["01012100"]
    assert not [p for p in broadcast_parts(found._jdf.queryExecution().executedPlan().toString()) if "Generate" in p]


def test_codes_of_one_long_range_are_made_by_many_tasks(spark):
    codes = ms.measure_scope_codes(measure(spark, "hs6: 010000-109999"))
    assert codes.count() == 100_000
    assert codes.select(F.spark_partition_id()).distinct().count() > 1


def test_quarters_of_measures_are_never_broadcast(spark):
    tree = spark.createDataFrame([("HS2017", "010121", "01012100"), ("HS2017", "010122", "01012200")], "vintage string, hs6 string, hts8 string")
    links = spark.createDataFrame([], "from_vintage string, to_vintage string, hs6_from string, hs6_to string")
    raw = measure(spark, "all").unionByName(measure(spark, "01012100, 99999999")).withColumn("end_date", F.lit("2018-04-01"))
    found = ms.materialized_lines(raw, tree, links)
    assert sorted(r.hts8 for r in found.collect()) == ["01012100", "01012200", "99999999"]
    assert not [p for p in broadcast_parts(found._jdf.queryExecution().executedPlan().toString()) if "Generate" in p]


def test_wildcard_lines_are_not_shuffled_once_made(spark):
    tree = spark.createDataFrame([("HS2017", "010121", "01012100")] * 2, "vintage string, hs6 string, hts8 string")
    found = ms.wildcard_lines(measure(spark, "all").unionByName(measure(spark, "all products")).withColumn("end_date", F.lit("2018-04-01")), tree)
    assert [r.hts8 for r in found.collect()] == ["01012100"]
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert not any(step in plan.split("BroadcastHashJoin")[0] for step in ("Aggregate", "Exchange"))
