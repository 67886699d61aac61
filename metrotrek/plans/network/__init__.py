"""Graph analysis with metros as vertices and travelled segments as edges."""
