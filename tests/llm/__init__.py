"""Tests for the corpus operators. All text they generate, including the insults, is synthetic test data."""
