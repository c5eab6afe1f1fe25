"""Paddock: motor-racing results analytics on Spark.

Raw race-history tables are cleaned, conformed into a star-schema warehouse
(five dimensions, two facts), and turned into championship, reliability,
overtaking, form and teammate metrics, a per-result feature store and the
tables behind the dashboards.  Every job is a declarative DataFrame plan, so
Catalyst and adaptive execution choose joins, partial aggregation and skew
handling at run time.
"""

__version__ = "0.1.0"
