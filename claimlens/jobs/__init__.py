"""Job entry points.

Every job takes a Spark session and the folder holding the landing table
(``provider_service_raw``), the release catalog (``release_catalog``) and the
state lookup (``state_regions``), runs one unit of work over the whole
landing data, and returns its result as a DataFrame.  Jobs that publish
tables write them under the session's checkpoint folder.
"""
