"""presswork: news-archive analytics on Spark.

The package turns fetched web pages into article records, validates, stores and
publishes them as messages, groups articles into topics with hashed TF-IDF
features and k-means, trains word vectors for similar-word search and text
embeddings, and labels arriving articles on Structured Streaming.

Layout:

* ``functions``  -- ``Column -> Column`` helpers (text cleaning, URLs, dates,
  JSON messages, vector math) and the one Python helper, the HTML selector.
* ``sources``    -- declared schemas and readers/writers for pages, articles,
  messages, models and text dumps.
* ``operators``  -- ``DataFrame -> DataFrame`` building blocks.
* ``plans``      -- end-to-end batch jobs that read a folder of tables.
* ``streaming``  -- Structured Streaming jobs with checkpointed, exactly-once
  sinks.
"""

__all__ = ["config", "schemas"]
