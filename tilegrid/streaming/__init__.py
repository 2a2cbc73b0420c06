"""Structured Streaming jobs that incrementally update tiles, legends and stored rows.

Each ``follow_*`` function starts a job on any streaming DataFrame. The corresponding ``stream_*``
function backfills that job from a stored table and returns the final result.
"""
