"""plans of airledger."""
