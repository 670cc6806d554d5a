"""Structured Streaming jobs that incrementally update persisted tables.

None of them sets a watermark. Late corrections and bill lines are never dropped, so each job's result is independent
of batch boundaries, arrival order and restarts.
"""
