"""Customer and purchase analytics on Spark DataFrames.

The package turns delivered customer and purchase records (typed tables or
raw comma-separated lines) into spending reports: per-customer summaries,
country and demographic statistics, activity rankings, data-quality audits,
approximate and sampled estimates, simple models and continuously updated
streaming versions of the main reports.

Every operator takes and returns DataFrames and is written with built-in
Spark expressions, so Catalyst keeps filters and column pruning at the scan
and aggregates are combined map-side before any shuffle.
"""

__all__ = ["session", "schemas", "sources", "functions", "operators", "plans", "streaming"]
