"""Shared storage paths and scratch space for intermediate results."""
