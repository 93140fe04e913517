"""Jobs that read inputs, run operators and write layers, reports and ledgers."""
