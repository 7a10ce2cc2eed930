"""codeloom: build, translate, audit and catalogue clinical codelists with Spark.

A codelist is a small delimited text file of medical or drug codes that
defines a condition or a treatment. codeloom holds every list of a whole
folder tree in one DataFrame keyed by ``list_path`` and expresses each
per-file step (parse, translate through a dictionary, deduplicate, report)
as one join or aggregation, so the number of Spark jobs does not grow with
the number of lists.
"""

__all__ = ["session", "layouts"]
