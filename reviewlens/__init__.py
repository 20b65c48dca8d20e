"""reviewlens: review analytics and game recommendations on Spark.

The package turns a raw export of game reviews into cleaned tables, profiles, sentiment
summaries, collaborative-filtering recommendations and the small tables behind leaderboards
and dashboards.  Every operator is a plain function from DataFrames to DataFrames, so Catalyst
plans the whole chain; jobs in :mod:`reviewlens.plans` wire operators to stored tables.
"""

__version__ = "0.1.0"
