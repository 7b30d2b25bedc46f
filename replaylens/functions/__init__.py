"""functions of the replay analytics library."""
