"""plans of the replay analytics library."""
