"""Generic, skew-tolerant DataFrame operators with no registry-specific logic."""
