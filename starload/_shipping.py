"""Ship the library's Python task code with each job.

Modules that hold functions run inside Python workers (Arrow batch functions) register
themselves here, so Spark serialises those functions by value. Executors then need only PySpark,
pandas and PyArrow, not an installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
