"""Models trained on the trade archive."""
