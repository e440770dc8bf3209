"""Text corpus preprocessing for language model training.

Documents are rows with `doc_id` and `text` columns. Every operator processes the full text, treats
null text as empty, and returns no rows for empty input. Extra columns never interfere, regardless
of their names: they are either dropped or passed through unchanged. Each operator's docstring
describes how it handles null ids, duplicate rows and ties.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
