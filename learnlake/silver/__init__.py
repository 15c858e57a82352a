"""Transformations from validated Bronze rows, with their parsed ``payload``, to the Silver tables."""
