"""Jobs for the daily load and its steps, backfilling missed runs, and history maintenance."""
