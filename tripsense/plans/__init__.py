"""Jobs: each function takes (spark, data_dir), reads the inputs it needs and returns a DataFrame."""
