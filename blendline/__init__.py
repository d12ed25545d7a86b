"""Cross-channel marketing analytics on Spark DataFrames.

The package turns landed platform extracts (web analytics, search, video and
two ad platforms) into one daily fact table, keeps that table restated as the
platforms revise their numbers, answers field-driven queries over it and
audits it for missing days, stale accounts and double counting.

Every operator is a function from DataFrames to a DataFrame; nothing is
collected to the driver except small, fixed configuration tables.
"""

__all__ = ["schema", "session"]
