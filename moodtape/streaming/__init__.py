"""Structured Streaming jobs that incrementally maintain tables matching their batch equivalents.

No job uses a watermark: post edits, revised candles and additional persona replies apply however late they arrive.
"""
