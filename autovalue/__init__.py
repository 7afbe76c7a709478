"""Distributed used-car price estimation on Spark.

The library turns scraped marketplace ads into typed, audited listings, fits
a smoothed target encoding plus least squares on the log price, evaluates it
on a reproducible hold-out split and scores request tables or streams from a
saved model bundle.  Every step is a DataFrame transformation; only small,
bounded state (counts, coefficients, vocabularies) reaches the Spark driver.
"""

__version__ = "0.1.0"
