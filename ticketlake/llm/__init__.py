"""Preparing text corpora for training language models.

Each module is one operator over a table of documents (or conversations):
``quality``, ``exact_dedup``, ``near_dedup``, ``line_dedup``,
``substring_dedup``, ``suffix_dedup``, ``decontaminate``, ``secret_scan``,
``chat_format``, ``conversation_repair``, ``clustering``, ``sharding`` and
``bpe``.  ``corpus`` applies them to the tables of a data folder.
"""
