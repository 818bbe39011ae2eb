"""Customer identity matching on Spark: resolves raw address, name and email feeds into customers."""

__version__ = "0.1.0"
