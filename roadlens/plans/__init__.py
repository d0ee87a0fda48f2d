"""End-to-end jobs over a data folder, one function of (spark, data_dir) per job."""
