"""Structured Streaming versions of the batch jobs.

Events can arrive weeks late and must still be counted, so these jobs use no event-time watermarks.
State that grows with event volume is kept in tables rather than in the state store, where it could
never be evicted. Each micro-batch reads only the days it affects.
"""
