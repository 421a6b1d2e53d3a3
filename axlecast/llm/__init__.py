"""Operators that turn a web crawl into training data for language models.

Documents are DataFrames with ``doc_id`` and ``text``; pages have ``page_id``, ``url`` and ``html``. Inputs may
contain nulls and duplicate rows. Each operator documents how it handles these and any extra columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each task and does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
