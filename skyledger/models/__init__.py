"""Models fitted on the stored readings."""
