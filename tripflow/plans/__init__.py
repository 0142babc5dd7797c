"""plans of the trip pipeline."""
