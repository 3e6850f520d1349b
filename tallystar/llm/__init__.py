"""Operators that prepare a text corpus for training language models.

Each module holds one operator over DataFrames; ``jobs`` applies them to the
tables of a folder with production parameters.

Python functions of this subpackage travel to the executors with each job, so
the executors need the libraries it uses but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
