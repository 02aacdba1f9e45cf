"""Graph preparation and ranking operators that transform graphs and DataFrames into DataFrames."""
