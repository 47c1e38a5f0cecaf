"""General-purpose DataFrame operators that are robust to data skew, large inputs and executor loss."""
