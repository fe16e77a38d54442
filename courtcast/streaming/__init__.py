"""Structured Streaming jobs.

Each ``*_writer`` function takes a streaming DataFrame and returns a ``DataStreamWriter``; set a
checkpoint location and a trigger, then start it. The matching ``stream_*`` job replays a landed
table through that writer, restarting the query partway through, and returns the stored result.

Corrections can arrive months late, so no writer uses a watermark to drop late rows.
"""
