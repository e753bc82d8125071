"""Spark jobs for multiple-choice question (MCQ) data around language-model training and evaluation.

The package cleans and samples question banks, parses reasoning chains, builds chat, instruction and
preference training sets, extracts answer letters from model replies, scores runs, computes rewards,
and ingests generated questions as batch or streaming jobs. Every job is a lazy DataFrame plan.

Layout:

* ``functions``  - Column-level building blocks (whitespace, hashing, letter extraction, chains, rewards).
* ``operators``  - DataFrame -> DataFrame operators (cleaning, sampling, examples, evaluation, ...).
* ``sources``    - table loading and file sources/sinks (CSV, TSV, JSON lines, submissions).
* ``plans``      - end-to-end jobs that read a folder of tables and return a result DataFrame.
* ``streaming``  - Structured Streaming jobs (generated-question ingest, reply upserts).
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python UDFs defined in this package are shipped to executors by value, so executors need no
# installed copy of the package (the driver's copy is the only one required).
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
