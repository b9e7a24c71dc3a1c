"""Football history, team form and goal predictions on Apache Spark."""

__version__ = "0.1.0"
