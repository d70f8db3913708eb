"""lakecheck: batch and streaming validation and curation of employee extracts on Spark.

Raw extract rows land as a Bronze table, are checked against composable rules
or a declarative column contract, split into a clean Silver table and a
quarantine, and curated into Gold aggregates.  Every operator is a
``DataFrame -> DataFrame`` function built from Spark's own expressions, so
Catalyst plans the work and it runs distributed.
"""

__version__ = "0.1.0"
