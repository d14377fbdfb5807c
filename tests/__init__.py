"""Tests for the payloom library."""
