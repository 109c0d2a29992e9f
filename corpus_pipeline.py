"""From raw documents to a tokenized training mix.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage's output is written as Parquet and read back as the next stage's input. When rerun with
the same input, settings and output folder, the pipeline resumes after the last completed stage.

Documents require ``doc_id``, ``text`` and ``source`` columns. Every stage reads the full text
regardless of length, returns empty output for empty input, and passes other columns through
unchanged regardless of their names.
"""

import argparse
import hashlib
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, coalesce, col, length, struct, xxhash64

from daybook import build_session
from daybook.llm.frames import column, unpack
from daybook.llm.minhash import MinHashConfig, drop_near_duplicates
from daybook.llm.mixing import mix
from daybook.llm.pieces import tokenizer_file
from daybook.llm.pii import learn_span_model, redact
from daybook.llm.queries import (
    ENCODING_TOKENIZER,
    SOURCE_MIX,
    add_round_trip_columns,
    read_corpus,
    read_training_labels,
)
from daybook.llm.toxicity import STARTER_LEXICON, drop_toxic, fit_lexicon
from daybook.sources import folders
from daybook.sources.workspace import resolve_output_folder

TOKEN_COLUMNS = ("token_ids", "n_tokens", "ids_sha256", "decoded_sha256")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity lexicon to the labels in ``sf_dir`` and drop documents scoring 0.5 or more.

    Null and empty texts are kept. Rows with a null id are scored but excluded from training.
    Duplicate rows are either all kept or all dropped.
    """
    return drop_toxic(docs, fit_lexicon(docs, read_training_labels(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group.

    If several rows share that id, identical or not, only one is kept. Rows with a null id, a null
    text or a text without words are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars`` if present.

    All rows are kept, including duplicates. Null and empty texts are unchanged.
    """
    return _update_char_counts(redact(docs, learn_span_model(docs)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, truncate or drop documents so that each source reaches its target share.

    A null source counts as its own source, and null ids are allowed. Texts without words are
    dropped. Duplicate rows tie in the random order and are sampled identically. ``n_chars`` is
    updated if present.
    """
    return _update_char_counts(mix(docs, SOURCE_MIX))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its packed token ids, plus hashes of the ids and the decoded text.

    Only columns named in ``TOKEN_COLUMNS`` are overwritten. All rows are kept, including
    duplicates. Null and empty texts produce no tokens.
    """
    passthrough = struct(*[column(name) for name in docs.columns if name != "text"])
    encoded = add_round_trip_columns(docs.select(passthrough.alias("row"), "text"))
    return unpack(encoded, **{name: col(name) for name in TOKEN_COLUMNS})


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Stage outputs are written under ``output_dir``, which defaults to a new folder in the shared
    folder. The subfolder is named after a fingerprint of the input and settings, so changing either
    starts a new run.
    """
    folder = folders.child(
        resolve_output_folder(spark, output_dir, "corpus"),
        _run_fingerprint(spark, sf_dir),
    )
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = _resolve_stage_path(spark, folder, name)
        if not folders.exists(spark, path):
            stage(spark, docs, sf_dir).write.options(
                **folders.SUCCESS_MARKER_OPTIONS
            ).parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _run_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    """Hash the settings, the tokenizer, and each input file's path, size and modification time."""
    table_paths = [
        folders.child(sf_dir, f"{name}.parquet") for name in ("documents", "labels")
    ]
    files = spark.read.format("binaryFile").load(table_paths, recursiveFileLookup=True)
    [files_hash] = files.agg(
        bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    settings = repr(
        [files_hash, *dict(STAGES), STARTER_LEXICON, MinHashConfig(), SOURCE_MIX]
    )
    tokenizer_bytes = Path(tokenizer_file(ENCODING_TOKENIZER)).read_bytes()
    return hashlib.sha256(settings.encode() + tokenizer_bytes).hexdigest()[:16]


def _resolve_stage_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the stage's committed output path or an unused path, skipping incomplete attempts."""
    path = folders.child(folder, f"{name}.parquet")
    attempt = 1
    while folders.exists(spark, path) and not folders.is_committed(spark, path):
        attempt += 1
        path = folders.child(folder, f"{name}-{attempt}.parquet")
    return path


def _update_char_counts(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", coalesce(length("text").cast("long"), "n_chars"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir)
