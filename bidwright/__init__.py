"""Procurement analytics on Spark: bid preparation, recommenders and a win predictor."""

__version__ = "0.1.0"
