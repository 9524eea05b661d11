"""Structured Streaming versions of the reports.

Sources are folders of Parquet files that receive new files over time
(purchases or delivered lines); each job runs with an availableNow trigger
and keeps its source offsets and operator state in a checkpoint folder, so
it can be stopped and restarted at any point without losing or repeating
input.
"""
