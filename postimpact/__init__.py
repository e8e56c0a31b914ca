"""postimpact: measure and predict how short public posts relate to market moves, on Spark.

The library cleans timestamped posts, matches each post to the next price bar with a
forward as-of join, tags topics and noise, reports impact statistics, builds text
features, trains and evaluates drop / noise / rise classifiers with Spark MLlib and
scores new texts in batch or as a stream.  Every step is a DataFrame transformation,
so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
