"""Lifecycle management, monitoring and sink integration for streaming queries."""
