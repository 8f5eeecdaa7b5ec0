"""Tests for graphdigest."""
