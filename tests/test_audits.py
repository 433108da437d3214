"""Checks that stop a build. The weights are made up for the tests."""

import pytest

from dutyframe.operators.audits import AuditError, check_weights


def test_weights_must_sum_to_one_and_have_no_zero_chapter(spark):
    make = lambda rows: spark.createDataFrame(rows, "hs6 string, hts8 string, s_h8_in_h6 double")
    good = make([("010121", "01012100", 0.25), ("010121", "01012110", 0.75), ("010122", "01012200", None)])
    assert check_weights(good) is good
    with pytest.raises(AuditError, match="sum to 1"):
        check_weights(make([("010121", "01012100", 0.25)]))
    with pytest.raises(AuditError, match="start with 00"):
        check_weights(make([("000121", "00012100", 1.0)]))
