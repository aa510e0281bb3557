"""Structured Streaming jobs that update stored tables as files arrive in a landing directory."""
