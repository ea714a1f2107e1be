"""Operators that turn raw documents into training data, and the queries that run them."""
