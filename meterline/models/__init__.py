"""Per-series and fleet-wide models fitted to meter readings."""
