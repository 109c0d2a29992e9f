"""Queries that run the operators with production settings on full tables in a data directory.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality, toxic), ``embeddings`` (vec_id, embedding, label) and ``pages``
(page_id, url).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    flatten,
    sha2,
    size,
    transform,
)

from daybook.llm.bpe import round_trip
from daybook.llm.collocations import collocations, rank_collocations
from daybook.llm.embedding_dedup import near_duplicate_vectors
from daybook.llm.exact_dedup import exact_duplicates
from daybook.llm.frames import ascii_lower, clean_text_column
from daybook.llm.merkle import build_manifest, verify_rows
from daybook.llm.minhash import near_duplicates
from daybook.llm.mixing import MixConfig, allocate_words
from daybook.llm.pieces import tokenizer_file
from daybook.llm.pii import find_personal_data, learn_span_model
from daybook.llm.pii_spans import CERTAIN_KINDS
from daybook.llm.quality import fit_quality, score_quality
from daybook.llm.token_counts import count_tokens
from daybook.llm.top_k import top_inner_products
from daybook.llm.toxicity import fit_lexicon, score_toxicity
from daybook.llm.urls import ALLOW, BLOCK, Rule, classify_urls
from daybook.sources import folders

ENCODING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512

SOURCE_MIX = MixConfig(weights=(5, 2, 1), volume=1.5, max_epochs=2)

MANIFEST_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
COLLOCATIONS_PER_LANGUAGE = 2000

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(folders.child(data_dir, f"{table}.parquet"))


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout set, whose labels must not be used for training."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_corpus(spark, data_dir, "labels").filter(~is_held_out())


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors within each label, linking pairs with cosine similarity of at least 0.93."""
    return near_duplicate_vectors(
        read_corpus(spark, data_dir, "embeddings"), 0.93, label="label"
    )


def add_round_trip_columns(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Add packed ``token_ids``, ``n_tokens``, and SHA-256 digests of the ids and decoded text."""
    tokenizer_path = tokenizer_file(ENCODING_TOKENIZER, tokenizer_dir)
    digests = {
        "ids_sha256": sha2("token_ids", 256),
        "decoded_sha256": sha2("decoded", 256),
    }
    return round_trip(docs, tokenizer_path).withColumns(digests)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning the token count and digests of both outputs."""
    round_trip_df = add_round_trip_columns(
        read_corpus(spark, data_dir, "documents"), tokenizer_dir
    )
    return round_trip_df.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed ``TOKEN_LIMIT``."""
    docs = read_corpus(spark, data_dir, "documents")
    counts_df = count_tokens(docs, tokenizer_file(COUNTING_TOKENIZER, tokenizer_dir))
    over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a digest of those in ``CERTAIN_KINDS``."""
    docs = read_corpus(spark, data_dir, "documents")
    pii_df = find_personal_data(docs, learn_span_model(docs))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return pii_df.select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in CERTAIN_KINDS
        ],
        sha2(format_spans(filter_spans(*CERTAIN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, predicting good when the probability is at least 0.3."""
    docs = read_corpus(spark, data_dir, "documents")
    model = fit_quality(docs, read_training_labels(spark, data_dir))
    return _select_predictions(score_quality(docs, model), 0.3)


def minhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have Jaccard similarity of at least 0.75."""
    return near_duplicates(read_corpus(spark, data_dir, "documents"))


def bit_sliced_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by quantised inner product for each vector id divisible by 20."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    vectors = vectors.withColumn("vec_id", col("vec_id").cast("long"))
    return top_inner_products(
        vectors, vectors.filter(col("vec_id") % 20 == 0), k=20, scale=64.0
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page URL by ``URL_RULES``, falling back to similarity to matched URLs.

    A URL that matches no rule is blocked only if its block probability passes the 0.9 threshold.
    """
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    classified_df = classify_urls(pages, URL_RULES, block_above=0.9, hide_rules=True)
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of words to take from each document under ``SOURCE_MIX``."""
    return allocate_words(read_corpus(spark, data_dir, "documents"), SOURCE_MIX)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, predicting toxic when the probability is at least 0.5."""
    docs = read_corpus(spark, data_dir, "documents")
    lexicon = fit_lexicon(docs, read_training_labels(spark, data_dir))
    return _select_predictions(score_toxicity(docs, lexicon), 0.5)


def audit_documents(original: DataFrame, received: DataFrame) -> DataFrame:
    """Verify received documents against a manifest of the originals and hash each Merkle proof."""
    audit_df = verify_rows(
        received, build_manifest(original, MANIFEST_FIELDS), MANIFEST_FIELDS
    )
    proof_digest = sha2(array_join(flatten("proof.siblings"), ""), 256)
    return audit_df.withColumn("proof", proof_digest).withColumnRenamed(
        "proof", "proof_sha256"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and add a digest of each normalised text."""
    digest = sha2(ascii_lower(clean_text_column("text")), 256).alias("text_sha256")
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text", digest)
    groups = exact_duplicates(docs, normalise=ascii_lower)
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def strongest_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ``COLLOCATIONS_PER_LANGUAGE`` bigram and trigram collocations per language."""
    collocations_df = collocations(read_corpus(spark, data_dir, "documents"))
    return rank_collocations(collocations_df, COLLOCATIONS_PER_LANGUAGE)


def _select_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )
