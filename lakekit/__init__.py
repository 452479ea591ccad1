"""lakekit: lakehouse pipeline jobs expressed as Spark DataFrame plans.

The library turns raw landed files into bronze, silver and gold tables, scores
data quality, filters and masks secured rows, audits grants, shares and lineage,
keeps versioned change tables, and maintains table layouts.  Every job is a
declarative DataFrame plan so Catalyst can prune, push down and pick join
strategies; Python runs only on the driver to build plans.
"""

__version__ = "0.1.0"
