"""Incident analytics on Spark.

Cleans raw exports of reported incidents into a typed master table, keeps it
current from an update feed, and derives the count tables, map extracts,
severity labels, arrest rates, word weights and forecasts that analysts and
dashboards read.  Every operator takes and returns a Spark DataFrame; jobs in
``blotter.jobs`` read a folder of input tables and run one operator each.
"""

__version__ = "0.1.0"
