"""Sources of the ledgerlens package."""
