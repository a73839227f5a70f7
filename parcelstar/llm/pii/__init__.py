"""Detection and redaction of personally identifiable information (PII).

``patterns`` defines the strict patterns that are always redacted. ``candidates`` generates a broader
set of spans, which ``detector`` classifies with boosted trees. ``redaction`` contains the Spark jobs.
"""
