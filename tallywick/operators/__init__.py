"""DataFrame operators for analyzing ratings, words and points."""
