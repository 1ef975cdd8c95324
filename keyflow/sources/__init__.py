"""Readers for the tables, logs, key sets and databases the jobs consume."""
