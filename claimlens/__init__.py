"""claimlens: provider cost and utilization analytics on Spark.

Annual claim-summary lines are loaded into a raw layer, typed and cleaned,
rolled up by provider, specialty, state and procedure, benchmarked against
same-specialty peers with exact quantiles, screened for statistical cost
outliers, modelled with MLlib and published as a star schema with reusable
measures.  Every step is a DataFrame transformation; nothing is collected to
the driver.
"""

__version__ = "0.1.0"
