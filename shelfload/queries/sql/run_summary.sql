SELECT * FROM run_totals
