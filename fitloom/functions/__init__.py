"""Column expressions that require no shuffle and also work on streaming DataFrames."""
