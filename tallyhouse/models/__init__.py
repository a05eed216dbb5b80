"""Statistical and machine learning models of candidacies and election results."""
