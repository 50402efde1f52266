"""Jobs over a folder of tables, end-to-end runs and incremental tables."""
