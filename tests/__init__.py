"""Tests for the joulecast package."""
