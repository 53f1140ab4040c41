"""Spark jobs for labelled digit images: IDX file catalogues and decoding,
capture cleaning, sample preparation, shard-averaged training of a small
neural classifier, model scoring and trainer-report analysis."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions of this package run inside Spark tasks; shipping them by value means
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
