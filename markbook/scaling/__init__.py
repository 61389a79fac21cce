"""Utilities for handling data skew in joins, rankings and iterative algorithms."""
