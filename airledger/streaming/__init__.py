"""streaming of airledger."""
