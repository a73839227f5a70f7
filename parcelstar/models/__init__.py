"""Models of delivery time, lateness, freight, demand and sellers.

Trained models are stored as warehouse tables. Per-seller and per-product parameters grow with the
business, so they stay distributed and are joined to the rows being scored.
"""
