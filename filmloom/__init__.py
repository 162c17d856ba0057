"""Film catalogue analytics on Spark: data preparation, analysis, enrichment and change streams."""

__version__ = "0.1.0"
