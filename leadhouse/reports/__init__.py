"""Business reports on leads, sales, calls and customers."""
