"""Operators that turn raw text, pages and chats into training data for language models.

Nothing else in the library imports this package. Its code is pickled by value with each task, so it
does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
