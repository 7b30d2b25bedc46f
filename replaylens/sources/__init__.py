"""sources of the replay analytics library."""
