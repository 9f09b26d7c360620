"""Structured Streaming jobs that apply the batch rules incrementally.

Each job checkpoints to the warehouse and resumes from its checkpoint on restart. No event-time
watermark is set, because late observations are still valid.
"""
