"""Table computations, each from DataFrames to a DataFrame."""
