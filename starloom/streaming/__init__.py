"""Structured Streaming jobs that keep warehouse tables up to date.

The jobs accept arbitrarily late data, so they use no watermarks. Deduplication state grows with every new message,
so use the RocksDB state store provider, as :func:`starloom.runtime.session.build_session` does. Results are stored
in bucketed tables, so each micro-batch shuffles only its own rows and the stored rows it affects.
"""
