"""dutyframe: tariff panels on Spark.

Builds quarterly and annual tariff panels by partner country and product from
rate schedules, import records and hand-coded policy measures, as composable
DataFrame operations.  Subpackages:

- ``sources``: typed scans of the input tables and writers for outputs.
- ``functions``: column expressions (code normalisation, dates, ad valorem equivalents).
- ``operators``: DataFrame -> DataFrame building blocks.
- ``plans``: the composed panel builds.
- ``streaming``: incremental versions of the record, notice and intervention jobs.
- ``jobs``: one function per named query, taking ``(spark, root)`` where ``root``
  is a folder holding the input tables as ``<name>.parquet``.
"""

__version__ = "0.1.0"
