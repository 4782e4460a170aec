"""Reading the shop's tables and writing results."""
