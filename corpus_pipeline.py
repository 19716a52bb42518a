"""From raw documents to packed training sequences, in five stages.

Toxic documents go, then exact copies, then near copies; personal data is
masked, and what is left is tokenised and packed.

Every stage takes whole texts of any length and all columns, whatever their
names, and works on an empty table. Repeated rows count as copies of each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsift.llm import exact_duplicates, near_duplicates, packing, personal_data, toxicity
from logsift.llm.bpe import vocabulary_text
from logsift.llm.membership import rows_without
from logsift.session import materialize
from logsift.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the toxicity model, taught by the ``labels`` table, finds toxic.

    Null and empty texts are not toxic and stay.
    """
    model = toxicity.train(docs, toxicity.training_labels(spark, tables_dir))
    # A score that the documents bring along is kept apart from the model's.
    own = {name: f"_own_{name}" for name in docs.columns if name.lower() == "score"}
    kept = toxicity.score(docs.withColumnsRenamed(own), model).filter("score < 0.5").drop("score")
    return kept.withColumnsRenamed({new: name for name, new in own.items()}).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text, the one with the smallest id; null and empty texts are one text."""
    return exact_duplicates.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies; texts without words stay."""
    found = near_duplicates.near_duplicates(docs)
    dropped = materialize(found.filter("not kept").selectExpr("doc_id AS id").distinct(), "near-copies")
    return rows_without(docs, dropped, "doc_id")


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind; null texts stay null."""
    return personal_data.mask_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences; a null or empty text is its end token alone."""
    return packing.pack(docs, vocabulary_text())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over the whole ``documents`` table; each result is written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
