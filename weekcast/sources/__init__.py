"""Reading the raw feeds and writing results."""
