"""Small test corpora. All words, addresses and numbers are synthetic."""

import hashlib
import random

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = {
    "aa": "ka lo mi nu pe ra si tu vo wa".split(),
    "bb": "sch ein ung ver ach keit öl üb tz ge".split(),
    "cc": "да не ко ми ра ту ше ло вы за".split(),
}

# Covers null and empty text, unusual whitespace, Unicode and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r ",
    "one",
    "Two  WORDS ",
    "\n a  b\tc \n\n d\n",
    "ÀÉ İstanbul ß 漢字かな 😀👍🏽 e\u0301",
    "no\u00a0break \u00a0 thin\u2009 space\u3000 \u0085 \x1c sep",
    "nul\x00byte \ufffd \U0010ffff \ufeff",
    "it's <s> <unk> <0x41> a\n <|endoftext|> ▁mark ▁▁",
]


def generate_text(seed, n_words, language="aa"):
    rng = random.Random(seed)
    words = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 4)) for _ in range(n_words)
    )
    return " ".join(map("".join, words))


def make_documents_df(spark, texts, ids=None, **columns):
    """Build a two-partition DataFrame with ``doc_id``, ``text`` and any extra string columns."""
    ids = range(len(texts)) if ids is None else ids
    table = {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    table |= {name: pa.array(values, pa.string()) for name, values in columns.items()}
    return spark.createDataFrame(pa.table(table)).repartition(2)


def make_embeddings_df(spark, vectors, ids=None, labels=None):
    table = {
        "vec_id": pa.array(range(len(vectors)) if ids is None else ids, pa.int64()),
        "embedding": pa.array(list(vectors), pa.list_(pa.float32())),
        "label": pa.array([0] * len(vectors) if labels is None else labels, pa.int32()),
    }
    return spark.createDataFrame(pa.table(table)).repartition(2)


def add_conflicting_columns(df):
    """Add string columns whose names collide with the operators' internal and output columns."""
    names = """row key id hash shard node count score spans n_words n_removed rejected token_ids
        offset lot rank first weight content layout kept result n_tokens decoded a.b"""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in names.split()))


def collect_records(df, order_by="doc_id"):
    return df.toArrow().sort_by(order_by).to_pylist()


def read_records(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_sample_texts(data_dir):
    return {row["doc_id"]: row["text"] for row in read_records(data_dir, "documents")}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()
