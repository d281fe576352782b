"""tabulon: explore, clean, chart and cluster tables with Spark.

Every operation takes a DataFrame and returns a DataFrame. The data path stays on Spark
executors; only bounded statistics (column moments, quantiles, cluster centres, small d x d
matrices) are brought to the driver to build the next plan.
"""

import sys

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send this package's functions to Python workers by value.

    Functions used inside ``mapInArrow`` / ``mapInPandas`` are pickled with cloudpickle;
    by default a module-level function travels as a reference that the executor must import.
    Pickling the package by value lets executors run it without an installed copy.
    """
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    register = getattr(cloudpickle, "register_pickle_by_value", None)
    if register is not None:
        register(sys.modules[__name__])


_ship_by_value()
