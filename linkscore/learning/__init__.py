"""Models fitted to one graph: link probabilities, calibration, embeddings and communities."""
