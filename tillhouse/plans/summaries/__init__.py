"""Build, refresh and query materialized summaries of the star schema."""
