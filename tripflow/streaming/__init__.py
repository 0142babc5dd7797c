"""streaming of the trip pipeline."""
