"""factorlake: company fundamentals and valuation factors as Spark DataFrame jobs.

Stored statement pages become a long fact table with margins and growth; the
facts meet daily prices as of their assumed publication dates to give
valuation multiples; each multiple is compared with outlier-trimmed rolling
quartiles of its own history to estimate upside.  Every function takes and
returns DataFrames covering all companies at once.
"""

__version__ = "0.1.0"
