"""Point-in-time customer features for app-activation propensity, on Spark.

From purchase, loyalty-point, e-mail and app-event tables the library builds
labelled training sets, scoring sets and realized outcome labels, taking each
user's features only from facts dated before that user's anchor date, plus
the reports, identity bridges, quality gates and streaming jobs around them.
"""

__version__ = "0.1.0"
