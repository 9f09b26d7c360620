"""Input file readers and table storage backed by a snapshot log."""
