"""Operations for building language-model training corpora from documents and web pages.

Functions of this package that run inside Python tasks travel with the tasks,
so executors need numpy and pyarrow but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
