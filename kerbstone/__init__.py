"""Inspect, clean, enrich and analyse police records of road collisions with Spark."""

__version__ = "0.1.0"
