"""Generic DataFrame operators for keyed data, used to build the retail jobs."""
