"""Five-stage pipeline from raw documents to packed training sequences, with Parquet checkpoints between stages.

Every stage takes ``(spark, docs, sf_dir)``, reads only ``docs`` and returns no rows for empty input. All stages except
the last preserve the input columns, including any extra ones.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.cluster.session import get_session
from barcast.llm.jaccard_join import drop_near_duplicates
from barcast.llm.language_id import drop_rejected, train_language_models
from barcast.llm.mixing import mix_sources
from barcast.llm.packing import cut_documents, place_pieces
from barcast.llm.queries import read_corpus_table
from barcast.llm.rows import checkpoint_step, unnest_columns, nest_columns
from barcast.llm.secret_scan import redact_secrets


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language models on the documents' labels and drop documents that match no known language.

    Texts that are null or contain no letters are dropped. Classification ignores a document's own label, so unlabelled
    documents can be kept. If no document is labelled, there are no models and every text containing a letter is kept.
    """
    models = train_language_models(docs)
    return (
        drop_rejected(docs, models)
        if models.languages
        else docs.filter(F.col("text").rlike(r"\p{L}"))
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the smallest ID in each connected component.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 0.8. Texts with no words
    and rows with a null ID are kept. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets, except examples shared by many sources, and recompute ``n_chars`` for modified texts.

    No rows are dropped, and null texts remain null.
    """
    redacted_df = redact_secrets(
        nest_columns(
            docs, doc_id=F.col("doc_id"), source=F.col("source"), text=F.col("text")
        )
    )
    return unnest_columns(
        redacted_df,
        text=F.col("text"),
        n_chars=F.expr("if(text <=> row.text, row.n_chars, length(text))"),
    )


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample, without replacement, the sources that exceed their weight in a mix with 95% of maximum entropy.

    Other sources are kept in full, so no rows are dropped if there is a single source or the sources are already
    balanced enough. Null is treated as a separate source, and a null or empty text counts as one word.
    """
    nested_df = nest_columns(
        docs, doc_id=F.col("doc_id"), source=F.col("source"), text=F.col("text")
    )
    return unnest_columns(
        mix_sources(nested_df, budget_share=None, target_entropy=0.95, max_epochs=1.0)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences, returning one row per piece with its token IDs and their checksum.

    A null or empty text is encoded as just the end-of-document token. Duplicate rows are each packed.
    """
    return place_pieces(cut_documents(docs)).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_copies),
    ("secret_scan", mask_credentials),
    ("source_mixing", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing to shared storage after each stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_step(
            spark, lambda stage=stage, input_df=docs: stage(spark, input_df, sf_dir)
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mask, mix and pack a text corpus."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(get_session("corpus-pipeline"), arguments.data_dir).write.parquet(
        arguments.output
    )
