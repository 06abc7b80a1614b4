"""Text corpus preprocessing for language model training: scoring, filtering, tokenization and archiving.

Nothing else in the library depends on this package. Unless an operator documents otherwise:

* it takes a DataFrame with `doc_id` and `text`, and ignores other columns regardless of name;
* null text is treated as an empty string, and text is never truncated;
* each input row yields one output row, even with null or duplicate ids; empty input yields empty output;
* intermediate results are written to `spark.checkpoint.dir` to tolerate executor loss.
"""
