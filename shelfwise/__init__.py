"""shelfwise: catalogue retrieval and question answering as Spark DataFrame jobs.

The package turns raw product exports, warranty Word files, customer-query
exports and the shopping assistant's question log into clean tables, vectors,
a searchable inverted-file index and bulk answers.  Every step is a
``DataFrame -> DataFrame`` function; Python runs on executors only where a
model or a file format needs it (Word parsing, embedding, generation, block
distance kernels).

Layout:

* ``sources``   -- reading raw tables, CSV exports, binary files; catalog sinks.
* ``functions`` -- Column expressions: trimming, parsing, text cleaning,
  file-name rules, vector maths, prompt rendering.
* ``operators`` -- reusable DataFrame operators: dedup, snapshots and change
  feeds, Word extraction, embedding, nearest-neighbour search, k-means,
  inverted-file index, generation, intent classification.
* ``plans``     -- the named jobs, each a function of ``(spark, data_dir)``.
* ``streaming`` -- Structured Streaming jobs over the question log and the
  catalogue change feed.
"""

__version__ = "0.1.0"
