"""From raw documents to packed training sequences, one stored stage after another.

Every stage takes rows with a null in any column, repeated rows and an empty
table; what becomes of them stands at each stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.llm.language import UNKNOWN, fit_languages, predict_languages
from vidlake.llm.mixing import mix_sources
from vidlake.llm.neardup import near_duplicates
from vidlake.llm.packing import pack_documents
from vidlake.llm.secrets import mask_secrets
from vidlake.llm.tokens import vocabulary_path
from vidlake.session import run_folder

# Below this a language is hardly likelier than the others.
LEAST_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; set ``lang`` to the one found.

    Null texts and texts without a letter go. Null ids and repeated rows stay.
    """
    found = predict_languages(docs, fit_languages(docs, F.lit(True)), keep=docs.columns)
    found = found.where((F.col("lang_pred") != UNKNOWN) & (F.col("lang_score") >= LEAST_SCORE))
    return found.select(*[F.col("lang_pred").alias(c) if c == "lang" else F.col(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near duplicates.

    Rows with a null id stay; rows that repeat an id stay or go together.
    """
    dropped = near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def mask_found_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret in the texts and count their characters anew; all rows stay, null texts as null."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source up to its share; documents of wanted sources may come twice.

    A null source is a source. Rows without words are never taken.
    """
    return mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the token pieces of all documents in sequences of 1,024 tokens; each row is a document of its own."""
    return pack_documents(docs, vocabulary_path())


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_found_secrets),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored as Parquet before the next stage."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
