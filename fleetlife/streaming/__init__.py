"""Streaming jobs for in-service engines and newly delivered files.

Each job has two parts. A class or function builds a writer from any streaming DataFrame, and the
writer can be started with any trigger. A ``stream_*`` job replays a stored table through that writer
in several micro-batches and returns the result. Rerunning with the same ``output`` resumes from the
checkpoint.

Arbitrarily late messages must still be processed, so no job uses a watermark.
"""
