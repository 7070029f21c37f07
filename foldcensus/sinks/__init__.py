"""Writers for tables and named files. Every write is atomic and safe to retry."""
