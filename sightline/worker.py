"""Make functions that run in Python workers travel with the task.

Modules whose code runs inside ``mapInArrow`` / ``mapInPandas`` call
``ship_with_tasks(__name__)``; their functions and classes are then pickled by
value, so executors need no installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def spread_for_python(df, row_id: str):
    """Spread the input of a slow Python pass over tasks by its unique row id.

    Pages and archives cost far more to parse than to move, and their sizes
    differ, so the number of files they arrive in should not decide how many
    tasks share the work.
    """
    return df.repartition(row_id)
