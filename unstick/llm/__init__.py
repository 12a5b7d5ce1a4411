"""Operators that prepare a text corpus for LLM training. The rest of the library does not depend on them.

Each operator adds its result columns to the input DataFrame, replacing columns of the same name. All other
columns pass through, regardless of name. Inputs may be evaluated more than once, so they must be deterministic.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party dependencies but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
