"""Dashboard views and measures over gold, and data quality views over silver."""
