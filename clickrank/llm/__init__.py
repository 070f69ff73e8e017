"""Text preprocessing for language-model training: extract, filter, deduplicate, format and mix.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless an operator says otherwise:

* null text is treated as an empty string, and empty input produces empty output;
* texts are processed in full, without truncation;
* other columns pass through unchanged, but any that share an output column's name are overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
