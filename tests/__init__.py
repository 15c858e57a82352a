"""Tests for the learnlake library."""
