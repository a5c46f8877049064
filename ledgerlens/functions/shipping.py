"""Shipping Python code that runs inside Spark tasks.

Functions handed to ``mapInArrow`` are pickled by reference when their
module is importable on the driver, and then fail on executors where the
package is not installed.  Registering a module for pickling by value sends
its code with each task, so a job works whether or not the executors have
the package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle the functions and classes of ``module_name`` by value from now on."""
    module = sys.modules[module_name]
    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass
