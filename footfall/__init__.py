"""Foot-traffic panels and policy evaluation on Spark."""

__version__ = "0.1.0"
