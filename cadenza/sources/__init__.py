"""Reading and writing the store's tables."""
