"""Structured Streaming jobs over a folder of daily air-quality files.

Readings may arrive weeks late or have an incorrect timestamp far in the future, and a correction must never
overwrite the first record received. An event-time watermark on the readings would therefore silently drop rows.
Jobs with keyed state watermark on the file date instead, and most others check each micro-batch against their
stored tables. Results are independent of how files are grouped into batches, and every job reports on each batch.
"""
