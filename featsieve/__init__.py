"""featsieve: feature selection and classification studies on wide labelled tables, as Spark jobs.

The package finds the columns of a wide labelled feature table that matter for the class,
measures how well classifiers predict from them, evaluates logged classifier runs, and turns
folders of labelled pictures into pixel and feature tables.  Every operator is a DataFrame
program or a ``pyspark.ml`` model, so that the same code runs on a laptop and on a cluster.

Layout:

- ``sources``: reading and validating feature tables, the picture store and annotations,
  and the run-scoped writers for selected tables, metrics, models and CSV exports.
- ``functions``: column-level helpers (class tokens, ranking arrays, entropy sums, PNG decoding,
  the chi-square tail) used inside Spark expressions or Arrow batches.
- ``operators``: preparation (label indexing, scaling, binning), selection and reduction
  (chi-square, seven information criteria, ReliefF, PCA), classifiers and metrics.
- ``plans``: whole jobs over a data folder: selection, classification, evaluation, profiling,
  image jobs and studies that compare selectors.
- ``streaming``: Structured Streaming versions of ingestion, scoring and evaluation.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
