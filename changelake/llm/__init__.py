"""Operators for preparing text corpora: archives, filtering, near-duplicate
removal, decontamination, source mixing and sharding.

Each module holds one operator with a general interface, and beside it the
job that applies the operator to the corpus tables of a folder."""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with their code, so executors
# need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
