"""Generic, skew-tolerant DataFrame operators with no business logic."""
