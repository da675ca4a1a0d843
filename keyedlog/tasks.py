"""Shipping this package's Python code to the tasks that run it."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_package() -> None:
    """Pickle functions of this package by value, so Python tasks need no installed copy.

    Folds, stateful processors and their helpers then run on executors that
    have only PySpark, pandas and pyarrow.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__.split(".")[0]])
