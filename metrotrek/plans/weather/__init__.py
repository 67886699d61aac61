"""Weather comfort and climate analysis for each metro."""
