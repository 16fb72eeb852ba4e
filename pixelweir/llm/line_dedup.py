"""Remove boilerplate lines shared by many documents, such as menus, footers and licences."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from pixelweir.llm import corpus
from pixelweir.llm.expressions import ascii_lower, split_lines, strip_whitespace
from pixelweir.llm.lines import (
    count_documents,
    hash_lines,
    remove_lines,
    with_dropped_positions,
)


def drop_common_lines(docs: DataFrame, min_documents: int = 10) -> DataFrame:
    """Drop every line whose normalised form appears in at least ``min_documents`` documents.

    Texts are split on line feeds. Lines are normalised by trimming ASCII whitespace and lowercasing
    A-Z; blank lines are never dropped. Counts and joins use only hashes and positions, so each full
    text is shuffled just once.

    Returns ``doc_id``, the remaining ``text``, the original ``n_lines`` and ``n_dropped`` for each
    row; empty input returns no rows. A null or empty text counts as one empty line. Duplicate rows
    count as one document and all get the same result. Null ids are passed through, texts are never
    truncated, and other columns are ignored.
    """
    texts = corpus.select_keyed_text(docs)
    line_hashes = hash_lines(texts, lambda line: strip_whitespace(ascii_lower(line)))
    common_lines = count_documents(line_hashes, "line").filter(
        col("n_documents") >= min_documents
    )
    return with_dropped_positions(texts, line_hashes, common_lines).select(
        "doc.doc_id",
        remove_lines(col("text"), col("dropped")).alias("text"),
        size(split_lines(col("text"))).cast("long").alias("n_lines"),
        size("dropped").cast("long").alias("n_dropped"),
    )
