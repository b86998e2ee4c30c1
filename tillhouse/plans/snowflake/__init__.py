"""Reports on the snowflake schema: sales roll up to stores and regions, with prices from products."""
