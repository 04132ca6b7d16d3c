"""Named jobs over the raw tables; each is a function of (spark, data_dir)."""
