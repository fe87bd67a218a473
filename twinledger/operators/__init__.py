"""Generic DataFrame-to-DataFrame operators with no claims-specific logic."""
