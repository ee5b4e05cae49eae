"""docsignals: turn collections of dated documents into structured signals with Spark.

The package covers the whole path of a dated-document corpus, such as central-bank
statements, minutes and press conferences:

* collection: meeting calendars from crawled pages, fetch tasks, URL candidates,
  first-available resolution against crawled responses and an upserted download ledger;
* conversion: HTML text extraction and PDF page assembly, with a conversion ledger;
* cataloguing: one metadata row per converted document, with dates, provenance,
  chair term and speaker, and the downloaded documents stuck before it;
* annotation: routing documents to rubric prompts, request rendering, resumable
  batch scoring with caller-supplied models, reply repair and strict parsing;
* comparison: where annotators disagree, per field, type, month and document,
  agreement beyond chance, signal series per month and per chair term, plus
  annotation coverage, token usage and cost accounting;
* streaming: incremental refresh of the catalogue and of divergence figures.

Every operator is a plain function over Spark DataFrames.
"""

__version__ = "0.1.0"
