"""Structured Streaming jobs.

Each job takes a stream and a folder in which it stores its checkpoints and output. Results are
independent of arrival order, micro-batch boundaries and restarts.
"""
