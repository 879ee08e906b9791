"""tripwire: fraud, fault and intrusion analytics as Spark DataFrame jobs.

Four families of jobs share one set of operators:

* payments  -- profiling, encoding, cross-validated fraud classifiers;
* plant     -- sensor-log block means, PCA residual and ARMA forecast detectors;
* netflows  -- botnet count features, SVM classification, n-gram fingerprints;
* honeypot  -- frequent items, Bloom filter and Count-Min summaries of a key stream,
  in batch and as Structured Streaming queries.

Every operator takes and returns DataFrames, so the work is planned by Catalyst and
runs on the executors; only small fitted parameters (cuts, centroids, projection
matrices) ever reach the Spark driver.
"""

__all__ = ["session"]
