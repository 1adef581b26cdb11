"""Spark pipelines that turn raw weather and air-quality API responses into tables, dashboards and models."""

__version__ = "0.1.0"
