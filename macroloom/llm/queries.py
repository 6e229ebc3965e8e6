"""Queries that run each corpus operator with default settings, given ``(spark, data_dir)``.

The data directory contains the Parquet tables ``documents``, ``pages`` and ``embeddings``. Where an
operator's output is as large as the corpus, its query returns a checksum instead, so that two runs
can be compared cheaply.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroloom.llm.byte_bpe import ByteBpe
from macroloom.llm.collision_search import nearest_neighbours
from macroloom.llm.frames import limit_arrow_batch_size
from macroloom.llm.identifiers import IDENTIFIER_KINDS
from macroloom.llm.language_id import fit_language_classifier, identify_languages
from macroloom.llm.lm_scoring import fit_language_model, score_texts
from macroloom.llm.packing import pack_pieces, tokenize_into_pieces
from macroloom.llm.personal_data import DISCOVERED_KIND, find_personal_data
from macroloom.llm.piece_codec import round_trip
from macroloom.llm.piece_model import PieceModel
from macroloom.llm.pivot_dedup import group_similar_embeddings
from macroloom.llm.repeated_passages import remove_repeated_passages
from macroloom.llm.simhash import find_near_duplicate_groups
from macroloom.llm.style_tree import extract_main_text
from macroloom.llm.tokenizer_files import (
    BYTE_BPE_FILE,
    PIECE_BPE_FILE,
    get_tokenizer_path,
)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and removed word counts, and a hash of the remaining text."""
    normalized_text = (
        r"trim(regexp_replace(coalesce(text, ''), r'\s{2,}|[\t-\r]', ' '))"
    )
    return remove_repeated_passages(_read_texts(spark, data_dir)).selectExpr(
        "doc_id", "n_words", "n_removed", f"sha2({normalized_text}, 256) AS kept_sha256"
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    articles = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return articles.selectExpr("*", "CAST(length(text) AS long) AS n_chars")


def neighbour_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each vector whose id is a multiple of 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.filter("vec_id % 20 = 0"), vectors)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document identifier span counts and hash, and all PII spans as kind:start:end."""
    format_spans = "array_join(transform({}, s -> concat(s.kind, ':', s.start, ':', s.end)), ',')".format
    identifier_spans = f"filter(spans, s -> s.kind != '{DISCOVERED_KIND}')"
    return find_personal_data(_read_texts(spark, data_dir)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in IDENTIFIER_KINDS
        ),
        f"sha2({format_spans(identifier_spans)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in 2,048-token sequences and its token id checksum."""
    chunks = tokenize_into_pieces(
        _read_texts(spark, data_dir), ByteBpe(get_tokenizer_path(BYTE_BPE_FILE))
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and its near-duplicate component id."""
    return find_near_duplicate_groups(_read_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    model = PieceModel.read(get_tokenizer_path(PIECE_BPE_FILE))
    return round_trip(_read_texts(spark, data_dir), model).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of documents to measure accuracy."""
    docs = read_corpus_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "text", "lang", _holdout_predicate(n_folds=4, fold=2)
    )
    predictions = identify_languages(
        docs, fit_language_classifier(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability with and without context, holding out 20%."""
    docs = _read_texts(spark, data_dir).selectExpr(
        "*", _holdout_predicate(n_folds=5, fold=1)
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return score_texts(docs, model).selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        f"{model.n_tokens}L AS train_tokens",
        "base_score",
        "score",
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's match count and component within its label, at cosine >= 0.93."""
    return group_similar_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


QUERIES = {
    query.__name__: query
    for query in (
        substring_dedup,
        html_extraction,
        neighbour_search,
        personal_data,
        sequence_packing,
        simhash_dedup,
        sentencepiece_round_trip,
        language_id,
        lm_scoring,
        embedding_dedup,
    )
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    limit_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _holdout_predicate(n_folds: int, fold: int) -> str:
    """Build the ``held_out`` expression. Null ids are in no fold, so they are used for training."""
    return f"crc32(CAST(doc_id AS string)) % {n_folds} <=> {fold} AS held_out"
