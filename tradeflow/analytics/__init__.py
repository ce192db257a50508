"""Reports on the feed, the markets and the published rankings."""
