"""Generic DataFrame operators for effective-dated data."""
