"""DataFrame-to-DataFrame operators: cleaning, quality checks, warehouse, merges, reports, risk."""
