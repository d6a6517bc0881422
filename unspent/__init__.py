"""Subscription breakage analytics on Spark.

Students prepay lesson hours in cycles. Breakage is the value of the hours they never book.
"""

__version__ = "0.1.0"
