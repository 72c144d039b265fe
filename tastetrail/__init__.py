"""Sequence-aware collaborative filtering on Spark.

The library tests whether a per-user model, trained only on users who rated movies in a similar
order, predicts a user's ratings better than a single global model. It provides the experiments
and their supporting jobs: ingestion, profiling, serving and updates.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side functions by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
