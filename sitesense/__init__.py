"""sitesense: indoor/outdoor classification of phone telemetry on Spark.

The library turns raw measurement exports (states with GPS, cell, Wi-Fi,
sensor and battery readings) into model features, builds balanced labelled
training sets, trains and tunes tree ensembles with Spark ML, evaluates them
with distributed aggregates and scores new measurements with the encoders
saved at training time.

Layout:

* ``sitesense.functions`` - column expressions (time, distance, signal,
  category cleaning) and the fixed vocabularies.
* ``sitesense.sources`` - Parquet tables, schema snapshots and checks, model
  persistence.
* ``sitesense.operators`` - DataFrame-to-DataFrame building blocks: the
  extraction joins, neighbour windows, sampling, profiles, features,
  metrics and model fitting.
* ``sitesense.plans`` - end-to-end jobs and reports over a folder of tables.
* ``sitesense.streaming`` - incremental extraction and scoring.
"""

__version__ = "0.1.0"
