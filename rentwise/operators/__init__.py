"""Operators: constraints as validation jobs, id generation, writes and approximate aggregates."""
