"""Layer jobs (bronze, silver, gold, whole-lake refreshes) and the named jobs over landed tables."""
