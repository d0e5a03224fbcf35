"""The NumPy and Arrow steps that tasks run on their own share of the rows.

They are sent along with each task, so executors don't need the library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
