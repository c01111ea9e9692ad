"""User, title and session features, computed as pure functions of silver events."""
