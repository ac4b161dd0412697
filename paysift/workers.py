"""Serialization support for running the library's Python kernels on executors that lack it."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle the module's functions by value. They must not depend on the rest of this package."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
