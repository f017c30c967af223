"""Named queries over a folder of tables, and the jobs that publish result tables."""
