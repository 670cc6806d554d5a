"""Operators that prepare a text corpus for language model training.

Input documents are rows with an integer `doc_id` and a `text`; some operators also read `lang` or `source`. Nulls and
duplicate rows are allowed. Unless documented otherwise, an operator preserves all input rows and columns, and its
result columns overwrite those of the same name. Texts are never truncated, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with the tasks, so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
