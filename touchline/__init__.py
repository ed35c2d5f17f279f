"""Football results on Spark: from landed CSV files to league tables, reports and ratings."""

__version__ = "0.1.0"
