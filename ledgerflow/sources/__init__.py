"""Stored tables: reading sources, writing derived tables, landing files and topics."""
