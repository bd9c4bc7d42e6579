"""Distributed training of classifiers, k-means and PCA."""
