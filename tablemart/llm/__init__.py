"""Preparation of text corpora for training: filtering, near-duplicate and
benchmark-leak removal, source mixing and sharding of document tables."""

import sys

from pyspark import cloudpickle

# Functions of this package that run in tasks are sent along with the job, so
# that the cluster's workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
