"""Structured Streaming jobs over a folder that receives delivered files."""
