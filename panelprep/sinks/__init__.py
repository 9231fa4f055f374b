"""Writers for files, catalog tables and relational databases."""
