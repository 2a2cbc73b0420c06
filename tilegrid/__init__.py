"""Waffle charts at any scale, on Apache Spark."""

import sys

from pyspark import cloudpickle

from tilegrid.charts import draw_charts, to_html, write_html
from tilegrid.operators.drawing import Drawing
from tilegrid.options import ChartOptions
from tilegrid.session import get_session
from tilegrid.sources.catalog import Catalog
from tilegrid.sources.store import Store

__all__ = [
    "Catalog",
    "ChartOptions",
    "Drawing",
    "Store",
    "draw_charts",
    "get_session",
    "to_html",
    "write_html",
]

# Pickle the functions that run in tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
