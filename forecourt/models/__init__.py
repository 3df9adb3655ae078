"""The 25 warehouse models as pure functions of DataFrames, and the catalog of their dependencies."""
