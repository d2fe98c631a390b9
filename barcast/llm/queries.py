"""Named queries that run the corpus operators on a folder's ``documents``, ``embeddings`` and ``pages`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm.embedding_dedup import link_similar_vectors
from barcast.llm.html_extraction import extract_main_text
from barcast.llm.jaccard_join import link_similar_documents
from barcast.llm.language_id import identify_languages, train_language_models
from barcast.llm.mixing import mix_sources, word_count
from barcast.llm.packing import cut_documents, place_pieces
from barcast.llm.rows import checkpoint_rows
from barcast.llm.secret_scan import EXAMPLE, FORMAT_RULES, LIVE, SHARED, scan_secrets
from barcast.llm.sharding import assign_shards
from barcast.llm.vector_search import top_k_inner_products
from barcast.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mix, targeting 95% of the maximum source entropy with at most four epochs per source."""
    docs = read_corpus_table(spark, data_dir, "documents")
    doc_tokens = checkpoint_rows(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("tokens"))
    )
    return mix_sources(doc_tokens, tokens=F.col("tokens"))


def kd_tree_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of eight shards of near-equal byte size, and include a checksum of its text."""
    checksum = F.crc32(F.coalesce("text", F.lit("")))
    assignment = assign_shards(
        read_corpus_table(spark, data_dir, "documents"),
        shards=8,
        carry={"text_crc32": checksum},
    )
    return assignment.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links at cosine similarity >= 0.9, its duplicate group, and whether it is retained."""
    return link_similar_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten matches by integer inner product for each vector whose id is divisible by 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return top_k_inner_products(
        vectors.filter("vec_id % 100 = 0"), vectors, k=10, scale=1024
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and token id checksum."""
    pieces = cut_documents(read_corpus_table(spark, data_dir, "documents"))
    return place_pieces(
        pieces.selectExpr(
            "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
        )
    )


def _format_spans(spans: Column, kinds: list[str]) -> Column:
    """Format distinct spans as comma-separated ``kind:start:end``, sorted by start, then by position in ``kinds``."""
    sortable_spans = F.transform(
        spans,
        lambda span: F.struct(
            span.start.alias("start"),
            F.array_position(F.lit(kinds), span.kind).alias("place"),
            span.end.alias("end"),
            F.concat_ws(":", span.kind, span.start, span.end).alias("label"),
        ),
    )
    return F.array_join(F.array_distinct(F.sort_array(sortable_spans).label), ",")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's matches for the three secret formats, and its spans with ownership-based verdicts.

    Sources are treated as owners and documents as repositories. ``spans`` labels each full match with its format and
    each value with its verdict, including random strings that have a single owner.
    """
    formats = [rule.kind for rule in FORMAT_RULES]
    verdicts = [LIVE, SHARED, EXAMPLE]

    def select_spans(
        field: str, labels: list[str], start_field: str = "start"
    ) -> Column:
        selected = F.filter("findings", lambda span: span[field].isin(labels))
        return F.transform(
            selected,
            lambda span: span.withField("kind", span[field]).withField(
                "start", span[start_field]
            ),
        )

    matches = select_spans("kind", formats, "match_start")
    return scan_secrets(
        read_corpus_table(spark, data_dir, "documents").select(
            "doc_id", "text", "source"
        )
    ).select(
        "doc_id",
        *(
            F.size(select_spans("kind", [kind])).cast("bigint").alias(f"n_{kind}")
            for kind in formats
        ),
        F.sha2(_format_spans(matches, formats), 256).alias("base_sha256"),
        _format_spans(
            F.concat(matches, select_spans("verdict", verdicts)), formats + verdicts
        ).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using Jaccard similarity >= 0.85 on four-word shingles."""
    return link_similar_documents(
        read_corpus_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web page's main text and its length in code points."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, excluding the ``held_out`` third of the documents from model training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    flagged_docs = docs.selectExpr(
        "doc_id", "crc32(string(doc_id)) % 3 <=> 1 AS held_out", "text", "lang"
    )
    models = train_language_models(flagged_docs.filter("NOT held_out"))
    return identify_languages(flagged_docs.drop("lang"), models).drop("text")
