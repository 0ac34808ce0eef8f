"""Operators that turn a web crawl into training data for a language model.

Each takes a DataFrame of documents with an integer `doc_id` column and a `text` column. Spark
handles partitioning and shuffling; each task processes its data with NumPy and Arrow.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need NumPy and Arrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
