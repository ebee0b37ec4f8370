"""Analytics reports on songs, listeners and listening activity over time."""
