"""Jobs: each takes (spark, data folder) and returns a DataFrame.

Modules group the jobs by purpose: profiling, preparation, stored models,
training, ingest and approximate statistics.
"""
