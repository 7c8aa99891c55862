"""riskloom: Spark-native operators for scoring card transactions and monitoring fraud models.

The package is organised by role:

* ``sources``    - reading tables, messages and staging folders; writing sinks.
* ``functions``  - column expressions shared by operators (NaN handling, seeded hashes).
* ``operators``  - DataFrame-in, DataFrame-out building blocks (ordering, features,
                   label joins, sampling, evaluation, drift, training, snapshots, monitoring).
* ``streaming``  - Structured Streaming jobs built from the same expressions.
* ``plans``      - end-to-end jobs over a folder of tables, one function per job.
"""

__version__ = "0.1.0"
