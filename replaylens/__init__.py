"""Replay analytics on Spark: decoded match replays to analysis tables."""

__version__ = "0.1.0"
