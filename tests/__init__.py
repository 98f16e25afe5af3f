"""Tests for the warehouse library."""
