"""sources of airledger."""
