"""Predictive and clustering models.

Per-seller, per-product and per-buyer features stay in tables and are joined in. Only a few coefficients or
centroids are collected to the driver. Time-based models train only on data from before their cutoff.
"""
