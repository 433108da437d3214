"""Size-checked broadcasts and the spread join give the same rows either way."""

from __future__ import annotations

from dutyframe.operators.joins import broadcast_if_small, is_small, spread_join


def _hinted(df) -> bool:
    return "broadcast" in df._jdf.queryExecution().logical().toString()


def test_size_check(spark):
    df = spark.range(10)
    assert is_small(df, 10) and not is_small(df, 9)
    assert _hinted(broadcast_if_small(df, 10))
    assert not _hinted(broadcast_if_small(df, 9))


def test_spread_join_matches_plain_join(spark):
    lines = spark.createDataFrame([(v, f"{i:08d}") for v in ("A", "B", "C") for i in range(200)], "vintage string, hts8 string")
    quarters = spark.createDataFrame([(q, v) for q in range(7) for v in ("A", "C", "D")], "q int, quarter_vintage string")
    plain = sorted(tuple(r) for r in lines.join(quarters, lines.vintage == quarters.quarter_vintage).collect())
    for limit in (10_000, 5):  # broadcast branch, then the bucketed branch
        got = sorted(tuple(r) for r in spread_join(lines, quarters, "vintage", "quarter_vintage", "hts8", 8, limit).collect())
        assert got == plain
        assert len(got) == 2 * 7 * 200
