"""Comptoir: retail analytics on Spark, from CSV ingestion to customer segmentation."""

__version__ = "0.1.0"
