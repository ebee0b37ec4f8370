"""Data exploration tools for the feeds and the lake: previews, schemas, profiles, samples, SQL."""
