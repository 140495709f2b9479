"""furrow: supervised learning and forecasting jobs expressed as Spark plans.

The package turns raw tables (meter readings, rate file lines, labelled
measurements, images, sequences, experiment observations and saved model
parameters) into clean tables, sliding-window datasets, repeatable splits,
fitted models, forecasts and metrics. Every public function takes and returns
DataFrames; heavy work runs as Spark joins, aggregates and windows, and only
the numeric kernels of neural fitting and scoring run as NumPy inside
Arrow-batched tasks.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]


def _pickle_by_value() -> None:
    # Functions that run in Python workers (Arrow batch scorers, shard
    # trainers) are shipped with their code, so executors need not have the
    # package installed.
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_pickle_by_value()
