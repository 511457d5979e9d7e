"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps,
with all their columns; the last returns the packed pieces. Between stages the
documents are written as Parquet, so a lost executor costs one stage's tasks.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from museflow.llm import near_duplicates, packing, personal_data, quality_rules, repeated_passages
from museflow.llm.chunks import read_columns, tokenizer_file
from museflow.session import fresh_folder
from museflow.sources.tables import table_path


def with_text(rows: DataFrame, columns: list[str], text: Column) -> DataFrame:
    """The columns of the struct ``doc`` with its text replaced, and n_chars, if present, set to its length."""
    new = {"text": text, "n_chars": F.char_length(text).cast(rows.schema["doc"].dataType["n_chars"].dataType)
           if "n_chars" in columns else None}
    return rows.select(*(new[c].alias(c) if c in new else F.col(f"doc.`{c}`") for c in columns))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the base checks or the learned rules reject."""
    labels = read_columns(spark, data_dir, "labels", "doc_id", "quality")
    judged = quality_rules.judge_documents(docs, quality_rules.fit_rules(docs, labels))
    return judged.where("quality.kept").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return near_duplicates.one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds too; untouched texts keep their white space."""
    cut = repeated_passages.remove_repeated_passages(docs)
    return with_text(cut, docs.columns, F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("doc.text")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    field = personal_data.learn_field(docs)
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"),
                       personal_data.masked_text(F.col("text"), field).alias("masked"))
    return with_text(rows, docs.columns, F.col("masked"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences."""
    return packing.pack_documents(docs.select("doc_id", "text"), tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; returns the packed pieces."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    folder = fresh_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
