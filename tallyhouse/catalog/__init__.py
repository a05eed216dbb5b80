"""Transformations for saved responses from a CKAN open-data catalog."""
