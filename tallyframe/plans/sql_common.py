"""Shared pieces of the SQL statements (DuckDB dialect) that define the reports.

The statements state each report's result directly over the stored tables
``customers`` and ``purchases``; the tests run them and compare.
"""

from tallyframe.plans.reports import LATEST_CUSTOMER_ROWS_SQL

# Purchases once per trans_id, with the amount as a double and NaN as null.
DISTINCT_PURCHASES_CTE = """dp AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY trans_id) AS rn FROM purchases) WHERE rn = 1),
fdp AS (
  SELECT *, CASE WHEN NOT isnan(trans_total) THEN CAST(trans_total AS DOUBLE) END AS f FROM dp)"""

LATEST_CTE = "latest AS (" + LATEST_CUSTOMER_ROWS_SQL + ")"

STRICT_BAND_SQL = """CASE WHEN {a} >= 10 AND {a} < 20 THEN '[10 to 20)' WHEN {a} >= 20 AND {a} < 30 THEN '[20 to 30)'
  WHEN {a} >= 30 AND {a} < 40 THEN '[30 to 40)' WHEN {a} >= 40 AND {a} < 50 THEN '[40 to 50)'
  WHEN {a} >= 50 AND {a} < 60 THEN '[50 to 60)' WHEN {a} >= 60 AND {a} <= 70 THEN '[60 to 70]' ELSE '' END"""

CATCH_ALL_BAND_SQL = """CASE WHEN {a} >= 10 AND {a} < 20 THEN '[10 to 20)' WHEN {a} >= 20 AND {a} < 30 THEN '[20 to 30)'
  WHEN {a} >= 30 AND {a} < 40 THEN '[30 to 40)' WHEN {a} >= 40 AND {a} < 50 THEN '[40 to 50)'
  WHEN {a} >= 50 AND {a} < 60 THEN '[50 to 60)' WHEN {a} IS NOT NULL THEN '[60 to 70)' END"""
