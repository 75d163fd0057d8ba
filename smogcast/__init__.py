"""smogcast: hourly air-quality time-series features, forecasting and risk scoring on Spark.

Every operator is a plain function over DataFrames keyed by a series id
(one monitoring location) and an hourly UTC timestamp.  Jobs compose them
into lazy plans that Catalyst optimises as a whole.
"""

__version__ = "0.1.0"
