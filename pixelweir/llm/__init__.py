"""Turn a text corpus into training data for language models.

The operators read ``doc_id`` and ``text`` from a documents table, and a few also read ``source``
or ``lang``. Other columns are never read, so they cannot cause name collisions. Null text is
treated as empty. A *document* is a distinct (id, text) pair: rows with the same id and text are
the same document, while rows with a null or shared id are distinguished by their text.
"""
