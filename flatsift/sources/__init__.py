"""Input delivery readers and table storage."""
