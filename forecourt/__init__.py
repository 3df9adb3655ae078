"""Forecourt: cleans, validates and models the sales and service data of a dealership group on Spark."""

__version__ = "0.1.0"
