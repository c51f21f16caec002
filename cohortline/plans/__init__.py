"""Jobs over the delivered tables, each a function of (spark, data folder)."""
