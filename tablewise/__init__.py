"""tablewise: exploratory analysis of large, messy tables as composable Spark DataFrame jobs.

Sub-packages:

- ``sources``: raw lines, zip archives, delimited and quoted text, CSV, and the table catalog.
- ``functions``: column expressions (scrubbing, date reading, calendar labels, rounding).
- ``operators``: cleaning, grouping, ranking, joining, profiling and chart statistics.
- ``plans``: the end-to-end analyses of the registry, penalty, food-stall and store data.
- ``streaming``: incremental, restartable versions of the ingest and reporting jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
