"""Structured Streaming jobs, and the supervisor that starts, monitors and stops them."""
