"""operators of the replay analytics library."""
