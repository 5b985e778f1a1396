"""Euclidean k-means: fitting, choosing k, and the analyses built on them."""
