"""Batch and streaming analytics for web-traffic logs, taxi trips and Spark event logs."""

__version__ = "0.1.0"
