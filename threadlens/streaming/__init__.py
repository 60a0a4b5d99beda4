"""Structured Streaming jobs that incrementally update stored results.

Rows can arrive months late and must still be counted, so no job sets a watermark. Each ``update_``
function processes the input that has arrived since the last call, as configured by its
:class:`~threadlens.streaming.feeds.StreamConfig`, and returns the stored result. Schedule it as
often as your freshness requirements demand.
"""
