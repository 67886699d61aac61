"""The two end-to-end jobs, plus standalone jobs for each of their outputs."""
