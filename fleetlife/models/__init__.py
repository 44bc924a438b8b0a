"""Per-fleet models: least squares, tree ensembles, regime clustering and a recurrent network."""

import sys

from pyspark import cloudpickle

# Pickle this package's NumPy helpers by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
