"""Data quality reports for the feed, batches and the stored history."""
