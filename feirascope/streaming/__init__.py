"""Structured Streaming jobs that incrementally update result tables as new files land in the input tables.

No job uses a watermark, because data can arrive arbitrarily late and must still be included.
"""
