"""DataFrame operators: dictionaries, size-checked and skew-safe joins, exact top-k
scoring, ranking metrics, preparation of play counts and implicit ALS."""
