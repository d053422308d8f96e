"""Validator economics and decentralization analytics for proof-of-stake networks, on Spark."""

__version__ = "0.1.0"
