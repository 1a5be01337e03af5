"""Summaries of the cleaned tables for dashboards and notebooks."""
