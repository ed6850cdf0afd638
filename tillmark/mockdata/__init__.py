"""Synthetic, deliberately dirty tables of any size, for load testing without customer data.

The same seed produces the same rows regardless of partitioning.
"""
