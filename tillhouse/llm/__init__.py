"""Operators that prepare a text corpus for training a language model.

Nothing else in the library depends on this subpackage. Unless its docstring says otherwise, an operator

* treats null text as empty and never truncates its input text;
* returns one result per input row, including rows with null ids and duplicate rows;
* overwrites input columns that share a name with an output column, and is unaffected by extra columns;
* returns an empty result for empty input.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
