"""Catalog tables, their storage directories, and the bronze, silver and gold layers."""
