"""ledgerlens: card-transaction risk analytics on Spark."""
