"""Streaming jobs that process data in micro-batches and resume from checkpoints.

Feed and log records can arrive arbitrarily late, so no job sets a watermark or drops late rows.
"""
