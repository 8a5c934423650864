"""Plans of the ledgerlens package."""
