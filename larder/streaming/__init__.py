"""Structured Streaming jobs. Every job keeps its progress in a checkpoint
folder, so a stopped run resumes where it left off, and publishes its
current result after each micro-batch."""
