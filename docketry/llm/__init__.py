"""Operators that prepare a text corpus for language-model training. Nothing else in the library depends on them.

Cleaning: ``main_text``, ``quality``, ``toxicity``, ``secret_scan`` and ``spelling``.
Deduplication: ``near_duplicates`` for texts and ``similar_vectors`` for embeddings.
Search: ``ranked_search``.
Dataset assembly: ``mixing``, ``token_counts``, ``pieces``, ``token_files`` and ``packing``.

``queries`` applies each operator to a whole table. The remaining modules are supporting utilities.
"""
