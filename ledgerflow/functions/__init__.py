"""Scalar column helpers: payload fields, money arithmetic."""
