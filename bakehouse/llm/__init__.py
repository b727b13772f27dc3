"""Preparing text corpora for language-model training: scoring, filtering, de-duplicating,
decontaminating, mixing and tokenising documents at cluster scale.

Each module holds one operator over a DataFrame of documents and its query over a folder of
tables. Functions that run in Python workers are shipped with the job, so executors need no
installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
