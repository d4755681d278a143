"""Structured Streaming jobs that incrementally update stored tables as responses arrive.

Each job takes a feed's stream, a store and a checkpoint folder, and returns the started query. None
uses a watermark: offline plays can arrive weeks late, and a watermark would drop them.
"""
