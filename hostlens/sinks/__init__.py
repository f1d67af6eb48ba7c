"""Distributed writers for the analysis results."""
