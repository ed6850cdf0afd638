"""Source file readers, and table and export writers that preserve existing data on failure."""
