"""Reusable DataFrame operators: header checks, conformance checks, keys, numbering, nesting."""
