"""operators of the trip pipeline."""
