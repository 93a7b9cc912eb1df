"""vecloom: vector indexing, nearest-neighbour search and search-quality evaluation on Spark.

Vectors live in DataFrames as ``array<float>``. Index builds, kNN joins, recall
scoring, benchmark reports, build-job logs and telemetry are expressed as Spark
jobs: built-in DataFrame operators where they suffice, and numpy kernels over
Arrow batches inside Spark tasks where a distance matrix or a graph walk is
needed. Sub-packages:

- ``functions``: column expressions (distances, validity, hashing, JSON text).
- ``sources``: binary vector files (.fbin, .u8bin, truth, raw, .npy, HDF5) as
  splittable Spark data sources, and their writers.
- ``operators``: validation, kNN joins, top-k, recall, quantisation, graphs,
  job logs, reports and telemetry.
- ``plans``: the named jobs, each reading the tables of a folder.
- ``streaming``: the continuous forms of the job-log, request and telemetry jobs.
"""

__version__ = "0.1.0"
