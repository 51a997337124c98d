"""Warehouse loads: the nightly full refresh of the star schema, and incremental updates."""
