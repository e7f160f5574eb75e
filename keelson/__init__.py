"""PySpark jobs for operational data, logs and text corpora.

Python functions that run in tasks are sent to the executors with the code
of this package itself, so it need not be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
