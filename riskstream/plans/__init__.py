"""Named jobs: each takes `(spark, base_dir)`, reads the tables in that folder and returns a DataFrame."""
