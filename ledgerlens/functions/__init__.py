"""Functions of the ledgerlens package."""
