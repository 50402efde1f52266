"""stockpulse: warehouse demand analytics as composable Spark DataFrame jobs.

Shipment exports become daily and weekly demand, demand patterns, per-SKU
features, segments, forecasts and reports; inbound, outbound and inventory
ledgers are summarised per report period and per logged question.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Grouped-map and per-partition functions are shipped to Python workers by
# value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
