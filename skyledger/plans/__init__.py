"""DataFrame transformations for dashboards, data quality checks and summaries."""
