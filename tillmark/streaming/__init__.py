"""Structured Streaming jobs that keep warehouse tables up to date.

Each job takes a warehouse and a stream and returns the started query. By default it processes the
available data and stops; with a trigger ``interval`` such as ``"1 minute"`` it keeps running.
Checkpoints are stored in the warehouse, so a restarted job resumes without losing or duplicating
rows. No job uses a watermark, because late data must always be included.
"""
