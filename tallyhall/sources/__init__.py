"""Read extracts, and write tables, views and read-optimized copies."""
