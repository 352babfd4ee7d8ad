"""Sources: landing-zone tables, broker feeds and seed CSV files."""
