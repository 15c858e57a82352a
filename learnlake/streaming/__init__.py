"""Consumers of the live event topic. Each processes all available messages, stops, and resumes on its next run.

An event can be redelivered arbitrarily late, so no watermark could safely expire its ID. The consumers
therefore keep no streaming state and deduplicate against their own tables.
"""
