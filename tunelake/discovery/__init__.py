"""Similarity and co-occurrence analysis of songs, artists and listeners, based on play history."""
