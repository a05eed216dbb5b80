"""Transformations of saved poll feeds, poll listings and the download queue."""
