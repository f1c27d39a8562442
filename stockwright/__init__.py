"""Order, inventory and production analytics on Spark, for a manufacturer that sells its own products."""

import sys

from pyspark import cloudpickle

from stockwright.session import build_session
from stockwright.sources.database import attach_database
from stockwright.sources.store import Store
from stockwright.sources.tables import Tables, open_tables

__all__ = ["Store", "Tables", "attach_database", "build_session", "open_tables"]

# Pickle by value so that the few helpers that run in Python workers are serialised with their
# tasks, and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
