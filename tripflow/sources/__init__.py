"""sources of the trip pipeline."""
