"""Operators that turn a raw corpus into training data for language models.

======================  ==========================================================================
``web_archives``        metadata and plain-text extraction from archived responses
``main_text``           main content extraction with a conditional random field over page blocks
``language``            language identification with unigram models summed over all segmentations
``quality``             rule-based quality filters, ordered by measured rejections per unit cost
``near_duplicates``     near-duplicate document clustering with HyperMinHash
``repeats``             repeated passage detection with a sparse suffix array
``decontamination``     benchmark overlap detection with winnowing
``personal_data``       detection and redaction of addresses, account numbers and secrets
``curriculum``          source mixing with weights that change during training
``tool_calls``          linking, ordering, validation and serialisation of tool calls in chat logs
``credentials``         detection of secrets and their associated identifiers and endpoints
``search``              inverted index and exact top-k BM25 retrieval for each query
``manifest``            Merkle tree over the corpus, with proofs and a version per changed row
======================  ==========================================================================

A document is a row with an integer ``doc_id`` and a ``text`` column. Operators that add columns overwrite
existing columns of the same name and preserve all others. Empty input produces empty output.
"""

from footfall.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
