"""DataFrame transformations for votes, candidacies and staging tables."""
