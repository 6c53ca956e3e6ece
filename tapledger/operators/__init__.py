"""Generic, skew-tolerant DataFrame operators with no fare-specific logic."""
