"""Models built with Spark ML. Features are SQL expressions, and training and prediction are distributed."""
