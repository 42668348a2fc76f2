"""nextbuy: repeat-purchase analytics on Spark.

From raw point-of-sale order lines and daily public case-count series, the
library profiles the data, removes abnormal and strictly periodic buyers,
labels each customer with the days until their next purchase, builds
time-stepped revenue, frequency and quantity scores, assembles them into one
sequence per customer, trains a gradient-boosted regressor with Spark MLlib
and reports accuracy by waiting-time band.

Every stage is a DataFrame-to-DataFrame function; the modules are grouped as

* ``sources``   - typed readers, rejection rules, table/CSV sinks, stage storage
* ``functions`` - column expressions (time parsing, week index, bands)
* ``operators`` - cleaning, labels, cadence, steps, scoring, features,
  evaluation, modelling and profiling operators
* ``plans``     - the end-to-end jobs and one runnable job per named query
* ``streaming`` - incremental ingestion and activity counts
"""

from nextbuy.config import StudyConfig

__all__ = ["StudyConfig"]
