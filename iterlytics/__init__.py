"""iterlytics: iterative link ranking, logistic regression and hit-ratio estimates on Spark DataFrames.

Every operator is a plain function from DataFrames to DataFrames built from Spark's own
column expressions, so Catalyst plans, prunes and pushes down as it would for hand-written SQL.
"""

__version__ = "0.1.0"
