"""DataFrame -> DataFrame operators: profiles, splits, features, similarity, models, votes and metrics."""
