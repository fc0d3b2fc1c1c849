"""ledgerframe: retail-banking analytics on Spark.

Cleans raw core-banking and CRM tables into a bronze layer, builds a customer
dimension, a payment fact and a customer risk report in a gold layer, loads
silver payments incrementally, and publishes a governed retention-risk data
product, with data-quality checks between the layers.  Every model is a lazy
DataFrame function built from Spark's own operators.
"""

__all__ = ["session", "functions", "sources", "operators", "plans", "streaming"]
