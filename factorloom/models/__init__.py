"""Models fitted to the point-in-time panel."""
