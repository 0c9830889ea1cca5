"""Tests for the corpus operators. All inline texts, labels and chat turns are synthetic."""
