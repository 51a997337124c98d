"""Runtime utilities for jobs: session setup, shared scratch storage and concurrent actions."""
