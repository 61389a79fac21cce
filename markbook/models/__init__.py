"""Models trained on competition results, with their evaluation metrics."""
