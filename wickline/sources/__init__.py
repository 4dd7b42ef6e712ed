"""Input readers and output table management."""
