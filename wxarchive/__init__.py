"""Weather-station archive analytics on Spark.

Lazy DataFrame functions over a daily observation archive (long form: one row
per station, day and element) and its station metadata: typed ingestion of the
yearly CSV files and fixed-width metadata, an enriched station catalog, data
audits, geography, climate summaries and streaming upkeep of the same answers.

Modules:
    functions   column expressions (typing, distance, calendar helpers)
    sources     readers for the raw archive formats and the CSV export sink
    operators   DataFrame-to-DataFrame analyses
    plans       runnable jobs: read the tables, run an analysis, write exports
    streaming   Structured Streaming jobs that keep answers current
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
