"""Reports over load logs, raw feeds and the loaded catalog. Each takes and returns DataFrames."""
