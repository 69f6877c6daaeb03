"""Operators that prepare a text corpus for training a language model.

Nothing else in tillflow depends on this package. Unless documented otherwise, every operator

- reads only the columns it names, so extra input columns cannot cause name collisions;
- treats null text as an empty string, and never truncates text;
- returns an empty DataFrame with the usual schema for empty input.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
