"""Workforce and sales analytics built on the source extracts and warehouse tables."""
