"""Structured Streaming jobs: scoring readings and keeping trial audits current."""
