"""Tests for the library. All people, addresses and orders in them are synthetic."""
