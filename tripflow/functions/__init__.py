"""Scalar column expressions used by every layer."""
