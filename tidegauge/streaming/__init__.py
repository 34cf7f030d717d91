"""Streaming jobs that incrementally update tables as files arrive.

Each ``maintain_*`` function resumes from its checkpoint, processes the new files in an inbox folder and
returns, so it can be scheduled at any interval and stopped at any time. Each ``stream_*`` function
replays a stored table through one of them, in arrival order, and returns the resulting table.
"""
