"""citelens: preprint citation and authorship analytics on Spark.

The package turns raw tables of preprints, daily citations, author
affiliations and author impact into first-year citation totals, author
roles, a pseudo h-index and the audits that go with them. Every function
takes and returns Spark DataFrames built from built-in expressions, so the
same code runs on a laptop and on a cluster.

Modules:

- ``sources``: typed table and CSV readers, and writers.
- ``functions``: column expressions (date parsing, checks, numeric helpers).
- ``operators``: table-agnostic building blocks (histogram, profiles,
  duplicate audits, breakdowns, order statistics).
- ``plans``: the citation, author, impact and linking jobs.
- ``streaming``: the same jobs kept current over arriving files.
- ``jobs``: one function per report, reading the tables of a folder.
"""

__version__ = "0.1.0"
