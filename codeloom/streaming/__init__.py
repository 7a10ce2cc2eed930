"""Continuous translation of list trees as their lines arrive."""
