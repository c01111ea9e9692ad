"""Models trained on the viewing features."""
