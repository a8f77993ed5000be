"""End-to-end queries over a folder of tables, and the report jobs."""
