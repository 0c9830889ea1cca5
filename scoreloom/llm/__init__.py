"""Text corpus preparation for language model training: filtering, deduplication, scoring and packing.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. They read no other columns,
so extra columns may have any name. Intermediate tables are written under `spark.checkpoint.dir`, where they
survive executor loss. The rest of the package does not depend on this subpackage.
"""
