"""DataFrame -> DataFrame operators: extracts, conformers, joins, windows, models."""
