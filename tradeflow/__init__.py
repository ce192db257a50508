"""Rank markets by trade flow on Apache Spark, from a live feed or from its archive."""

from tradeflow.settings import Settings, Windows

__all__ = ["Settings", "Windows"]
