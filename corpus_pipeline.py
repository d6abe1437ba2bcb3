"""From raw documents to training sequences.

Each stage takes what its predecessor kept. All but the last return documents
with their columns; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.llm.contamination import uncontaminated_documents
from logweave.llm.line_dedup import without_repeated_lines
from logweave.llm.quality import good_documents
from logweave.llm.queries import packed_pieces
from logweave.llm.simhash import distinct_documents
from logweave.llm.storage import stored
from logweave.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are probably not worth training on."""
    return good_documents(docs)


def line_deduplication(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that an earlier document or line has too."""
    return without_repeated_lines(docs)


def near_deduplication(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return distinct_documents(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that give away benchmark items."""
    return uncontaminated_documents(docs, read_table(spark, data_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and cut them into full sequences."""
    return packed_pieces(docs)


STAGES = [("quality rules", quality_rules), ("line deduplication", line_deduplication),
          ("near deduplication", near_deduplication), ("decontamination", decontamination), ("packing", packing)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; every stage but the last is stored before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
