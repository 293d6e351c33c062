"""pricewise: sale-price regression analytics on Spark.

Profiles and cleans house-sale tables, builds one-hot / min-max / Box-Cox
features, splits rows by a seeded hash, trains and tunes penalised boosted
regression trees with distributed histogram split search, scores stored
tree models, and reports error metrics and feature importances -- all as
Spark DataFrame jobs.
"""

__all__ = ["schema"]
