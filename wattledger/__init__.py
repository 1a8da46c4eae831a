"""Electricity load analytics on Spark, for feeds that revise previously published data."""

__version__ = "0.1.0"
