"""Unoptimized reference implementations of the library's computations, and test tables."""
