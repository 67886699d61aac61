"""Structured Streaming jobs that incrementally update tables as edit and weather files arrive."""
