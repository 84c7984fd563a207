"""Build conversation summaries and transcripts from chatbot logs with Apache Spark."""

import sys

from pyspark import cloudpickle

from chatledger.rules import CORRECTED, Rules, Timing

__all__ = ["CORRECTED", "Rules", "Timing"]

# Pickle the few Python functions used in tasks by value, so executors don't need the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
