"""Distributed model training on full tables.

Training rows stay on the executors. Only model-sized results are collected to the driver: moment
matrices, centroids, trees, averaged weights and scores. An estimator is a frozen dataclass of
hyperparameters whose ``fit`` takes ``Examples``; the fitted model's ``predict`` adds the column
``mu`` to a DataFrame.
"""
