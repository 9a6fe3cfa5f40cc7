"""Structured Streaming versions of the load and of the live figures.

Every job runs with a checkpoint location, so a stopped job restarts where
it left off: the file source remembers which files it processed, the
state store keeps running aggregates, and every sink write replaces data
by key or by whole snapshot, so a micro-batch that is run again after a
failure applies nothing twice.
"""
