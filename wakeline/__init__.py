"""Spark jobs for ship position reports: cleaning, close encounters, tracks and feed quality."""
