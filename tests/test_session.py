"""Tables stored between the steps of a long job."""

from __future__ import annotations

import os
from urllib.parse import unquote, urlparse

from pyspark.sql import functions as F

from dutyframe.session import compact


def test_large_tables_are_stored_compressed(spark):
    rows = spark.range(50_000).select((F.col("id") % 7).alias("n"), F.create_map(F.lit("AAA"), F.col("id") % 3).alias("adj"))
    stored = compact(rows)
    assert stored.groupBy("n").count().collect() and stored.count() == 50_000
    assert stored.where("adj['AAA'] = 2").count() == rows.where("adj['AAA'] = 2").count()
    size = sum(os.path.getsize(unquote(urlparse(f).path)) for f in stored.inputFiles())
    assert 0 < size < 50_000 * 8
