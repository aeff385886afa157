"""PII detection: generate candidate spans, score them with boosted trees and filter by threshold.

Documents are processed row by row with built-in SQL functions, so no Python runs on the executors
and no shuffle is needed.
"""
