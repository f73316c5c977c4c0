"""Presence analytics on Spark: who is online, by outfit, faction and server."""

__version__ = "0.1.0"
