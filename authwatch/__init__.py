"""authwatch: security-event analytics on Spark.

Normalizes captured login results into one event schema, moves events as JSON
messages, detects SSH brute force with configurable rules and scopes over
tables and streams, and keeps a flat JSON Lines alert log that can be queried.
"""

from pyspark import cloudpickle as _cloudpickle

import authwatch as _self

# Operators that run Python on executors (arrival order, custom rules, stream
# state) send their functions by value, so executors need only PySpark,
# pandas and pyarrow, not this package.
_cloudpickle.register_pickle_by_value(_self)

from authwatch.operators.rules import BruteForceRule
from authwatch.operators.scopes import Scope, BATCH, DAILY, SERIAL, SLIDING_WINDOW
from authwatch.operators.detect import detect, detect_scopes

__all__ = [
    "BruteForceRule",
    "Scope",
    "SERIAL",
    "BATCH",
    "SLIDING_WINDOW",
    "DAILY",
    "detect",
    "detect_scopes",
]
