"""End-to-end pipelines from raw extracts to materialized reports, with each step logged."""
