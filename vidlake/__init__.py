"""vidlake: a PySpark engine for video-channel statistics.

It turns landed video-API responses and landed CSV files into typed channel
and video tables, loads them by staged full refresh, and answers the
reporting questions a channel team asks: audience size, most viewed videos,
average views, monthly dashboards, month-on-month change, publishing
consistency and view-count outliers.

Every job is a composition of DataFrame operations, so Catalyst plans it and
it runs unchanged from a laptop to a large cluster.
"""

__version__ = "0.1.0"
