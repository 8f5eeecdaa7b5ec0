"""Structured Streaming jobs. Each maintains tables in an output folder and resumes from its checkpoint on restart."""
