"""Core logic as DataFrame-to-DataFrame transformations, independent of table locations."""
