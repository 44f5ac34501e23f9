"""Column helpers (text, clock labels, JSON lists) and distributed global positions and ranks."""
