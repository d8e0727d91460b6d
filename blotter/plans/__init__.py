"""End-to-end pipelines: integration, mart, star schema, and the refresh that runs all three."""
