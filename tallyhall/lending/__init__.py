"""College library analytics: loans, stock, fines and borrowing patterns."""
