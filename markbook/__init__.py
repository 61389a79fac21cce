"""Track-and-field top lists on Spark: extraction, cleaning, publishing and analysis."""

__version__ = "0.1.0"
