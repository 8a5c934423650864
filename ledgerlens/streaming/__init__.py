"""Streaming of the ledgerlens package."""
