"""Structured Streaming jobs. Each stores its tables and checkpoints in a single folder and resumes from it on restart."""
