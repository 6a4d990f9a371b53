"""Readers for landing zone files, message topics and archived exports."""
