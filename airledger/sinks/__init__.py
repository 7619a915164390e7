"""sinks of airledger."""
