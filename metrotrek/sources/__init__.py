"""Read the input sheets and write output tables."""
