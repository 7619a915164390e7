"""operators of airledger."""
