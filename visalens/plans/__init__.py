"""Named queries of (spark, data_dir) and end-to-end study jobs."""
