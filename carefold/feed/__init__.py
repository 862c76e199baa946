"""Schemas, validation and lookups for the feed of insert and delete requests."""
