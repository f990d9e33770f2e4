"""tillroll: retail invoice-line analytics on Spark.

The library turns a table of invoice lines (one row per product line of an
invoice) into cleaned stages and business reports: sales trends, country
rankings, customer cohorts, lifetime value, RFM segments, cancellation rates
and bought-together recommendations.  Every operator is a function from
DataFrames to a DataFrame built only from Spark's own relational operators, so
the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
