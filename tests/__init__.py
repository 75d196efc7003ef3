"""Tests of the staffhouse library."""
