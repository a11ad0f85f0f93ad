"""Prepare text corpora for language model training: filter, deduplicate, tokenize, pack, shard.

A corpus is a DataFrame with an integer `doc_id` and a `text` column. Unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Per-document operators return one row per input row, regardless of its id.
- Cross-document operators first deduplicate the corpus with `corpus.deduplicate_by_id`.
- An added column replaces an input column of the same name; no other name is reserved.
- An empty corpus produces an empty result with the usual schema.
"""

from lateline.sources.tasks import register_module_by_value

register_module_by_value(__name__)
