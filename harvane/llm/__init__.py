"""Operators that turn a raw text corpus into training data for language models.

A *document* is a row with an integer `doc_id` and a `text`. Operators that add columns preserve all
rows and all other columns, and overwrite any existing column with the same name as an added one.
"""

from pyspark import cloudpickle

import harvane

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(harvane)
