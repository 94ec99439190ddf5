"""Structured Streaming jobs.

Each `start_*` function takes a streaming DataFrame and an output folder, stores its checkpoint in
that folder, and returns the running query. Restarting with the same folder resumes from the
checkpoint. By default a query stops once the available input is processed; with an `interval` it
keeps running on a processing-time trigger.
"""
