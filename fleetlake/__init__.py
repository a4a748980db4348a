"""fleetlake: fleet telemetry for motorcycle training, as Spark jobs.

The package decodes JSON feed messages (vehicle, GPS, traffic camera, weather,
emergency and test-drive failures) into typed tables, flattens uploaded GPX
tracks, raises geofence events with per-device cooldowns, enriches positions
with the latest good weather and air quality, and prepares the results for SQL
and dashboard export. Everything is expressed with DataFrames and Structured
Streaming so that it partitions across a cluster.

Layout:

* ``sources``   -- readers for the raw tables, the message log, GPX documents
                   and warehouse connections.
* ``functions`` -- column expressions (geodesic distance, location handling,
                   time formatting, JSON encoding).
* ``operators`` -- DataFrame -> DataFrame building blocks (feed decode,
                   ordered per-device scans, cooldowns, batching, ...).
* ``plans``     -- the named jobs: each takes ``(spark, folder)`` and returns a
                   DataFrame.
* ``streaming`` -- Structured Streaming ingest and stateful operators.
"""

import sys

from pyspark import cloudpickle

__all__ = ["__version__"]
__version__ = "0.1.0"

# Functions shipped to Python workers (grouped pandas functions, folds) are
# pickled by value, so executors need no copy of this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
