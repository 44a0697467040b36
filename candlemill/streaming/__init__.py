"""Structured Streaming jobs over landed files.

No job sets a watermark: the feed publishes bars days late, and late data must still be processed.
Every sink is idempotent per micro-batch, so a restart neither loses nor duplicates rows.
"""
