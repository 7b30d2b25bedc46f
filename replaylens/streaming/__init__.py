"""streaming of the replay analytics library."""
