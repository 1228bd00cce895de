"""Record linkage between listings and the hotels in the master catalogue."""
