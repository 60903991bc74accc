"""Continuous loads with Structured Streaming.

No stream uses a watermark, because rows can arrive months late and must still be processed. The stored tables
serve as the state, and every micro-batch function is idempotent.
"""
