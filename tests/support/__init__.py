"""Independent brute-force reference implementations, and helpers for comparing library results against them."""
