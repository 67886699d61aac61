"""Travel-planning data jobs on Spark: metro areas, visits, weather and trips."""

__version__ = "0.1.0"
