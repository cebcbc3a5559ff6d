"""Reports and analyses that transform stored tables into result DataFrames."""
