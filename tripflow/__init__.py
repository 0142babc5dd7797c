"""tripflow: a Spark pipeline for taxi trip records.

Landing files of two fleets are ingested into bronze tables that survive schema
drift, cleaned into silver tables with one shared schema, unified into a gold
table, and reported on. See the README for the layout.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Functions that run on executors travel with their code, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
