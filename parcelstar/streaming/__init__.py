"""Structured Streaming jobs that keep warehouse tables up to date as feed rows arrive.

Each job returns a ``DataStreamWriter``; the caller chooses the trigger and starts it. Several keep
state for every order ever seen, because they must accept arbitrarily late data, so run them on the
RocksDB state store as ``parcelstar.session`` does.
"""
