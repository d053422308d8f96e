"""Operators that turn a crawl into training data. Nothing else in the library depends on them."""
