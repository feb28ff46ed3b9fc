"""Data sources for messages, exports and archives."""
