"""Seller-churn analytics on marketplace data, written as PySpark jobs."""
