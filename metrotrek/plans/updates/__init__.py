"""Jobs that merge changes into stored tables."""
