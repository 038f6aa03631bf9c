"""Runnable jobs of the credit mart: layered tables, reports, operations,
models, and the reference SQL the tests compare them with."""
