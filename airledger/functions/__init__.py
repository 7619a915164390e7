"""functions of airledger."""
