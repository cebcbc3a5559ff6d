"""Models trained on purchases and the catalogue, each with its own evaluation report."""
