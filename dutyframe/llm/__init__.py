"""Operators for preparing training text: filtering, deduplication, decontamination,
secret finding, tokenising, archiving, sharding and chat formatting.

Each module holds one operator with its own general interface; ``jobs`` has one
function ``(spark, root) -> DataFrame`` per query over the input tables.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors by value: a cluster needs no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
