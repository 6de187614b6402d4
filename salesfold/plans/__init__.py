"""Composite jobs over the store: replaying the change feed and applying one post."""
