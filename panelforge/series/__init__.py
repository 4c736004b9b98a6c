"""Statistics of single series: one measure of one country, a figure per year.

A series has no more figures than the extracts have year columns, so each fits
in one row; Spark spreads the rows, and numpy works on each inside the tasks.
Functions of this subpackage travel with the job that uses them, so executors
need numpy, pandas and pyarrow but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
