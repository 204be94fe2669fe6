"""Structured Streaming jobs that incrementally update tables as reports arrive.

No stream uses a watermark, because reports can arrive months late and must still be included. Each
``start_*`` function returns the running query. When restarted with the same ``StreamState``, a
query resumes without losing or duplicating rows. Results never depend on micro-batch boundaries or
arrival order.
"""
