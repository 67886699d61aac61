"""Analysis of trips and the metros they visit, based on the trip sheets."""
