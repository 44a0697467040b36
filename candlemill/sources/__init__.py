"""Data sources for bars: landed tables, a live quote source, its responses and staged CSV files."""
