"""Corpus jobs ``(spark, folder) -> DataFrame`` over ``<folder>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm import exact_dedup, language_id, lexical_search, manifest, mixing, nearest_neighbours, packing, simhash_dedup, substring_dedup, token_store, tokens, toxicity, url_filter
from starcast.runtime import new_table_path

TOKENIZER = "$TOKENIZER_DIR/byte_bpe_50k.json"
WORD_TOKENIZER = "$TOKENIZER_DIR/word_bpe_49k.json"
SHINGLE_WORDS, MAX_BITS = 3, 2

URL_RULES = [
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold for holding out labels."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.exact_groups(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return nearest_neighbours.nearest_neighbours(_table(spark, folder, "embeddings"), "vec_id % 50 = 0", k=5)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every use of every document in the flattest source mix that repeats no source more than twice."""
    return mixing.mix(_table(spark, folder, "documents"), max_repeats=2.0).select("doc.doc_id", "source", "weight", "repeats", "block", "position")


def toxicity_model(spark: SparkSession, folder: str, learn: Column | None = None) -> toxicity.ToxicityModel:
    """A toxicity model from the labelled documents, or those of them that ``learn`` selects."""
    labels = _table(spark, folder, "labels").select("doc_id", "toxic")
    if learn is not None:
        labels = labels.where(learn)
    return toxicity.fit_toxicity(_table(spark, folder, "documents").select("doc_id", "text").join(labels, "doc_id"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    model = toxicity_model(spark, folder, _fold(5) != 0)
    scores = toxicity.score_toxicity(_table(spark, folder, "documents"), model)
    return scores.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to crawl, by rules and by the text of their URLs."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), URL_RULES, url_filter.train_url_model(spark))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, related texts together."""
    return packing.pack(_table(spark, folder, "documents"), TOKENIZER, length=1024)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the known ones."""
    docs = _table(spark, folder, "documents")
    model = language_id.fit_languages(docs.where(_fold(3) != 1))
    found = language_id.label_languages(docs, model)
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score", "spans")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 35 words that also occur elsewhere."""
    kept = substring_dedup.drop_repeated_passages(_table(spark, folder, "documents"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed a context of 1024 tokens."""
    return tokens.token_counts(_table(spark, folder, "documents"), TOKENIZER, limit=1024)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash_dedup.near_groups(_table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BITS)


def verified_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A manifest of all documents per language, and its check against a copy that lost capitals in a third of them."""
    docs = _table(spark, folder, "documents")
    protected = ["doc_id", "source", "lang", "n_chars", "text"]
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = [F.translate("text", capitals, capitals.lower()) if c == "text" else F.col(c) for c in protected]
    copied = F.when(_fold(3) == 0, manifest.row_digest(*changed))
    rows = manifest.build_manifest(docs, protected, "doc_id", "lang", {"copied": copied})
    rows = rows.withColumn("folded_root", manifest.fold(F.coalesce("copied", "leaf"), F.col("proof")))
    return rows.select(
        "doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Place and checksum of every document's token ids, read back from a newly written token store."""
    path = new_table_path(spark, "token-store")
    token_store.write_tokens(_table(spark, folder, "documents"), path, WORD_TOKENIZER, end_id=1)
    return token_store.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def matching_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share the most telling terms with each benchmark item."""
    return lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=10)
