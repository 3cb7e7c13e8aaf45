"""staylens: short-stay rental analytics on Spark.

Profiles and cleans a listings scrape and its review dump, builds model-ready
features, ranks listings and hosts, scores review sentiment, recommends
listings with similar descriptions, and trains, tunes and applies price
models -- all as DataFrame and Spark ML jobs that run at cluster scale.
"""

__version__ = "0.1.0"
