"""Jobs that track progress on the goal metros and plan visits to the remaining ones."""
