"""Software-delivery metrics from the Git history of many repositories, computed on Spark."""

__version__ = "0.1.0"
