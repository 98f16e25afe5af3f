"""Operators that turn raw documents and web pages into training data for language models.

Nothing else in the library depends on this package. Its code is pickled by value and shipped with
the tasks, so executors need numpy, pyarrow and tiktoken installed, but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
