"""Readers that parse input tables and raw downloads into typed rows."""
