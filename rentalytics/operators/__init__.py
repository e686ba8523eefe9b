"""Cleaning steps and analyses.  Every operator is lazy: it takes DataFrames
and returns a DataFrame without running a job."""
