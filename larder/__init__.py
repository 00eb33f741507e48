"""Demand forecasts and ingredient purchase orders on Apache Spark."""

from larder.settings import Settings

__all__ = ["Settings"]
