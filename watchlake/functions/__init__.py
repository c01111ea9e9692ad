"""Column expressions shared by all jobs: timestamps, event metrics and JSON Lines parsing."""
