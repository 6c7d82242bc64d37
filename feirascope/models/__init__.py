"""Fitted models. All passes over the training data run in Spark; only coefficients and centroids are collected."""
