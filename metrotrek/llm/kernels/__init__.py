"""Array routines that tasks run on one bounded batch at a time."""
