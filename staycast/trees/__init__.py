"""Histogram-based second-order gradient boosting (Chen and Guestrin, 2016) for training many models at once.

``binning`` computes the bins and bins the rows in Spark, once for all models. ``training`` runs the fits as Spark jobs.
``blocks`` implements per-task processing of rows, which are stored as plain ``cells`` or delta-encoded ``chains``.
``splits`` finds splits from the aggregated histograms, and ``forest`` defines the fitted model.

All sums are exact, so a model depends only on its training rows and settings, not on how the rows are partitioned.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with the tasks and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
