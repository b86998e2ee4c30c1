"""Jobs that load or update the star and snowflake schemas."""
