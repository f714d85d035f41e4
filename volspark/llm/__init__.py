"""Text corpus preparation for language model training.

Filters: ``language``, ``quality``, ``toxicity``, ``near_duplicates`` and ``decontamination``.
Selection: ``importance``. Outputs: ``token_store``, ``packing``, ``archives`` and ``reply_trees``.
Embeddings: ``vector_search``, ``clustering`` and ``embedding_duplicates``.
``jobs`` runs them on the tables in a data directory. The rest of the library does not depend on
this package.
"""
