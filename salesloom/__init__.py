"""Clean, join, analyse and publish retail sales data with PySpark."""
