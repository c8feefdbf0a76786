"""paysentry: payment-fraud screening as Spark DataFrame jobs.

The package validates and enriches payment transactions, derives per-account
history (run velocity, last position, time since the previous payment), scores
them with a rule set blended with a boosted-tree model, explains the model with
exact tree Shapley values, opens and folds analyst cases, and computes the
monitoring figures (rates, histograms, quantiles) over stored decisions, for
both batch tables and Structured Streaming sources.

Layout:
  functions/  column expressions (lookups, hashes, clock parsing, geometry)
  sources/    readers, decoders, idempotent sinks and the model store
  operators/  DataFrame -> DataFrame building blocks
  plans/      end-to-end jobs that read a folder of tables and run one task
  streaming/  Structured Streaming versions of the continuous jobs
"""

import sys

__all__ = ["schemas", "session"]


def _ship_code_with_functions() -> None:
    """Pickle this package's functions by value, so Python workers need no install of it.

    The pandas operators (tree explanations, stream history) run in Python
    workers; shipping their code with the function keeps executors free of a
    separate deployment step.
    """
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    register = getattr(cloudpickle, "register_pickle_by_value", None)
    if register is not None:
        register(sys.modules[__name__])


_ship_code_with_functions()
