"""shoplens: Spark-native analytics for an online shop and its clickstream.

The package turns raw shop tables (categories, products, users, browsing
sessions, orders and an app tracker feed) into documents, customer value
segments, sales trends, product metrics, co-view affinity, conversion funnels
and purchase journeys.  Every operator is a lazy ``DataFrame -> DataFrame``
function built from Spark SQL expressions; the ``plans`` package wires them to
stored tables and the ``streaming`` package runs the tracker feed as
Structured Streaming queries.
"""

__version__ = "0.1.0"
