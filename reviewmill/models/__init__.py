"""Spark ML models that impute missing review fields and predict slow runs.

Each uses a chronological train/test split to match how it would be used in production.
"""
