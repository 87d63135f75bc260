"""Operators: ordered steps, lookups, manifests and routing, file jobs, sinks and checks."""
