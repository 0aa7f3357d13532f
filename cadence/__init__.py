"""Behavioural analytics on event logs, as Spark DataFrame jobs.

Turns timestamped activity into weekly per-entity feature vectors, finds
recurring weekly patterns by clustering, measures how stable they are over
time and across groups, relates them to outcomes, predicts outcomes from the
first weeks of activity and explains which behaviours drive the predictions.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python code that runs inside Spark tasks (pandas UDFs, mapInPandas) is
# shipped with the task by value, so executors need no separate install.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
