"""castlake: podcast and video platform analytics on Spark.

Raw playback, ad and ad-slot feeds are ingested with Structured Streaming,
cleaned, deduplicated latest-wins and validated into silver tables, and rolled
up into the gold tables a publisher dashboard reads.  The same library holds
the catalog (assets, ad sets, A/B groups), episode timeline and A/B-test
operators, each a DataFrame-in, DataFrame-out function over whole tables.
"""

__version__ = "0.1.0"
