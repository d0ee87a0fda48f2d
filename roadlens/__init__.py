"""roadlens: trajectory analytics on Spark.

Per-frame road-user tracks (heading tracks at intersections, highway tracks,
a live feed of engineered rows and a log of model scores) are cleaned,
labelled, turned into kinematic and windowed features, profiled, split,
scaled, cut into sequences, used to train MLlib classifiers and monitored with
Structured Streaming.  Every step is a DataFrame -> DataFrame function.

Layout:
    functions/   column expressions (NULL-safe clipping, angle wrapping, ...)
    sources/     table readers, CSV ingest, sinks and staging
    operators/   DataFrame operators (cleaning, labels, windows, profiling, ...)
    plans/       the end-to-end jobs, one function of (spark, data_dir) each
    streaming/   the live-feed monitor
"""

__version__ = "0.1.0"
