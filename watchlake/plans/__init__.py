"""Batch jobs that move events from landing files through bronze and silver to gold."""
