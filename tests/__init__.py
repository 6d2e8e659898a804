"""Tests for the library. All names, numbers and texts are synthetic."""
