"""Incremental loads that update the star schema without a full rebuild.

These jobs require ``src_seq`` to be unique across all loads of a feed, which ``plans.staging``
guarantees. They reject a load that would assign the same surrogate key to two natural keys.
"""
