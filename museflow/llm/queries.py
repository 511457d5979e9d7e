"""Jobs over a data folder: each applies one operator to its whole table.

Columns that stand for large results (texts, ids, spans) are digests derived
here from what the operators return.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from museflow.llm import bpe_codec, hard_negatives, html_text, near_duplicates, packing, personal_data, quality_classifier, quality_rules, repeated_bytes, repeated_passages, token_counts, topk_search, whitening
from museflow.llm.chunks import read_columns, tokenizer_file
from museflow.session import materialize


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document and whether the document represents it."""
    return near_duplicates.near_duplicates(read_columns(spark, data_dir, "documents", "doc_id", "text"))


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 4096 tokens."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text")
    return token_counts.count_tokens(docs, tokenizer_file("piece_bpe_32k.model"))


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest embeddings by inner product for every hundredth vec_id, in whole 1024ths."""
    vectors = read_columns(spark, data_dir, "embeddings", "vec_id", "embedding").select(
        "vec_id", topk_search.scaled_components(F.col("embedding")).alias("v"))
    return topk_search.top_k(vectors, F.col("vec_id") % 100 == 0)


def encode_and_decode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as SHA-256 digests."""
    vocabulary = tokenizer_file("byte_bpe_50k.json")
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text")
    return docs.select("doc_id", bpe_codec.round_trip_digests(F.col("text"), vocabulary).alias("digests")).select(
        "doc_id", "digests.*")


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract_pages(read_columns(spark, data_dir, "pages", "page_id", "url", "html"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that each document loses to passages of earlier documents, and a digest of the rest."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text")
    return repeated_passages.remove_repeated_passages(docs).select(
        "doc.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def remove_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes that each document loses to earlier 100-byte strings, and a digest of the rest."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text")
    return repeated_bytes.remove_repeated_bytes(docs).select(
        "doc.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def pack_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of 4096."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text")
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


def judge_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn quality rules from the labels and apply them to every document."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text")
    labels = read_columns(spark, data_dir, "labels", "doc_id", "quality")
    judged = quality_rules.judge_documents(docs, quality_rules.fit_rules(docs, labels))
    return judged.select("doc.doc_id", *(f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: pattern matches per kind, and all spans."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text")
    field = personal_data.learn_field(docs)
    found = docs.select("doc_id", personal_data.personal_spans(F.col("text"), field).alias("all_spans"))
    found = found.withColumn("matches", F.filter("all_spans", lambda s: s["by_pattern"]))
    digest = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("matches", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(digest("matches"), 256).alias("base_sha256"),
                        digest("all_spans").alias("spans"))


def mine_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding, in whole 256ths; every seventh row bears the next label by mistake."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_columns(spark, data_dir, "embeddings", "vec_id", "label", "embedding").select(
        "vec_id", label.alias("label"), topk_search.scaled_components(F.col("embedding"), 256).alias("v"))
    return hard_negatives.mine_negatives(vectors, F.col("vec_id") % 50 == 0)


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened components of every embedding, in whole 64ths moved by a million; one row per component."""
    vectors = read_columns(spark, data_dir, "embeddings", "vec_id", "embedding").select(
        "vec_id", F.transform(topk_search.scaled_components(F.col("embedding"), 64), lambda x: x + 1_000_000).alias("v"))
    rows = whitening.usable_rows(vectors)
    fitted = whitening.fit_whitening(rows, components=32)
    components = whitening.whiten(rows, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("k", "whitened"))
    return components.select(
        "vec_id", (F.col("k") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.array(*map(F.lit, fitted.explained)).cast("array<double>"), F.col("k")).alias("explained"),
        F.lit(fitted.identity_error).alias("identity_error"))


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the documents, by checksum of their id, is held out of the learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    measured = materialize(read_columns(spark, data_dir, "documents", "doc_id", "text").select(
        "doc_id", quality_classifier.text_statistics("text").alias("statistics")))
    labels = read_columns(spark, data_dir, "labels", "doc_id", "quality").where(~held_out)
    score = quality_classifier.fit_classifier(measured, labels).score(F.col("statistics"))
    return measured.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))
