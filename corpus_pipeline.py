"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. Every stage but the last preserves its input
columns, so each can also run standalone. Null ids, duplicate rows and empty tables are handled as
documented by the operators in `macroloom.llm`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macroloom.llm.byte_bpe import ByteBpe
from macroloom.llm.frames import (
    limit_arrow_batch_size,
    pack_row,
    unpack_row,
    checkpoint_to_parquet,
)
from macroloom.llm.language_id import fit_language_classifier, identify_languages
from macroloom.llm.packing import pack_pieces, tokenize_into_pieces
from macroloom.llm.personal_data import find_personal_data, redact_spans
from macroloom.llm.queries import read_corpus_table
from macroloom.llm.repeated_passages import remove_repeated_passages
from macroloom.llm.simhash import drop_near_duplicates
from macroloom.llm.tokenizer_files import BYTE_BPE_FILE, get_tokenizer_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language.

    A null ``lang`` is filled with the predicted language.
    """
    limit_arrow_batch_size(spark)
    classified_df = identify_languages(
        _select_text_columns(docs), fit_language_classifier(docs)
    )
    accepted_df = classified_df.filter("NOT rejected").withColumn(
        "lang", F.coalesce("row.lang", "lang_pred")
    )
    return unpack_row(accepted_df, docs, ["text", "lang"])


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicate documents, keeping the lowest id in each cluster."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen earlier in the corpus, and drop documents that lose all their words."""
    deduped_df = remove_repeated_passages(_select_text_columns(docs)).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    return _replace_text(deduped_df, docs, F.col("text"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``. No documents are dropped."""
    limit_arrow_batch_size(spark)
    return _replace_text(
        find_personal_data(_select_text_columns(docs)), docs, redact_spans()
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token ids, checksum and sequence position."""
    limit_arrow_batch_size(spark)
    pieces = tokenize_into_pieces(docs, ByteBpe(get_tokenizer_path(BYTE_BPE_FILE)))
    return pack_pieces(pieces).withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("personal_data", redact_personal_data),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing after each stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir), name)
    return docs


def _select_text_columns(docs: DataFrame) -> DataFrame:
    """Select id and text, and pack the other columns so operator output can't overwrite them."""
    return docs.select("doc_id", "text", pack_row(docs, without="text"))


def _replace_text(df: DataFrame, docs: DataFrame, new_text: Column) -> DataFrame:
    """Restore the columns of ``docs`` with the new text, recomputing ``n_chars`` if present."""
    df = df.withColumn("text", new_text).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    return unpack_row(
        df, docs, [name for name in ("text", "n_chars") if name in docs.columns]
    )
