"""DataFrame -> DataFrame operators: cleaning, market matching, topics, statistics,
features, evaluation, vectors, training and scoring."""
