"""End-to-end jobs that process data through the bronze, silver and gold layers."""
