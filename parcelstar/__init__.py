"""An order-delivery data warehouse built on PySpark.

Marketplace CSV extracts are staged as strings, transformed into a star schema of delivery times
and order totals, validated, and then served to reports, models and streaming jobs.
"""

__version__ = "0.1.0"
