"""Personalised recommendations and title relationships derived from viewing history."""
