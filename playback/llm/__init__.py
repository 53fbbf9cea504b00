"""Operators for preparing text to train language models on.

Every module holds one operator as a function from DataFrame to DataFrame, followed by the
query that applies it to a folder of tables:

* ``chat`` - conversations as training text, with a loss mask that can be read back
* ``token_counts`` - tokens per document without encoding whole texts
* ``licenses`` - licence notices, inherited from the nearest directory that has one
* ``simhash`` - groups of near copies by fingerprint distance
* ``quality_rules`` - text statistics judged by monotonic boosted trees
* ``language_model`` - a hashed maximum-entropy model that scores texts
* ``repeats`` - removal of byte strings that an earlier document already has
* ``packing`` - documents cut and packed into sequences of fixed length
* ``contamination`` - documents that hold benchmark items, reordered ones included
* ``quality_classifier`` - text quality from learned word and character n-gram vectors
* ``source_terms`` - how the words of a language's sources differ
* ``prefix_trie`` - common beginnings of conversations, and the work they save
* ``language_id`` - the language of a text by its nearest centroid
"""
