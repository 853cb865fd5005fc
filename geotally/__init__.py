"""geotally: word counting over text collections and k-means clustering of
2-D points (cell towers seeded at their LTE sites) as Spark DataFrame jobs.

Subpackages:

* ``functions`` - column expressions (tokenising, distances, formatting, hashing draws)
* ``sources``   - typed readers and writers (text, tower CSV, point files, tables)
* ``operators`` - DataFrame-to-DataFrame building blocks (filters, seeds, nearest
  centroid, k-means rounds, merges, sketches)
* ``plans``     - whole jobs over a folder of tables, one function per report
* ``streaming`` - Structured Streaming versions of the counting, labelling and merge jobs
"""

__version__ = "0.1.0"
