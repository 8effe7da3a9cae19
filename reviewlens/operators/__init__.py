"""Reports over review and trip DataFrames, grouped by subject."""
