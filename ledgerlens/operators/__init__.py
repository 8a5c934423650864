"""Operators of the ledgerlens package."""
