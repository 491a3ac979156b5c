"""tsreduce: principal component reduction of aligned numeric time series on Spark.

The package turns a store of raw sensor points, series metadata and named
series lists (datasets) into a few principal-component series per dataset,
with their metadata, catalog entries and a table of explained variance.

Subpackages:

- ``sources``   -- table schemas, readers and the layered output store.
- ``functions`` -- column expressions shared by the operators.
- ``operators`` -- DataFrame operators: current-row rules, profiles, checks,
  vector assembly, covariance, PCA fit and projection, naming, validation.
- ``plans``     -- named jobs over a folder of input tables.
- ``streaming`` -- Structured Streaming versions of the ingest and serve jobs.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship the package's functions to Python workers by value, so tasks run
# even where the package is not installed on the executors.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
