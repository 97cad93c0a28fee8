"""From raw documents to packed training sequences.

Each stage reads what the one before it kept. All but the last return the
columns of `documents`:

1. language: drops documents whose language can't be told.
2. near_duplicates: keeps the first document of each group of near duplicates.
3. benchmark: removes passages of benchmark items from the texts.
4. secrets: replaces secrets in the texts by a mark.
5. pack: tokenizes the texts and packs them into sequences.

`n_chars`, where the table has it, follows the texts. Null texts have no
language and go in the first stage. Repeated rows stay as they are. `doc_id` must not be null.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from chipguard.llm import decontaminate, language_id, packing, secret_scan, simhash
from chipguard.sources.tables import read_table
from chipguard.workspace import new_workspace


def _recounted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def _unused(docs: DataFrame, name: str) -> str:
    """`name`, made longer while `docs` has a column of that name."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    learnt, found = language_id.learn_languages(docs), _unused(docs, "language")
    return docs.withColumn(found, language_id.language_of(F.col("text"), learnt)).where(~F.col(found)["rejected"]).drop(found)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    later = simhash.near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)


def benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _recounted(decontaminate.without_passages(docs, read_table(spark, sf_dir, "benchmark")))


def secret_marks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    found = _unused(docs, "secrets")
    marked = secret_scan.with_secrets(docs, found)
    return _recounted(marked.withColumn("text", secret_scan.redacted(F.col("text"), F.col(found))).drop(found))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [("language", language), ("near_duplicates", near_duplicates), ("benchmark", benchmark),
          ("secrets", secret_marks), ("pack", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table `documents` under `sf_dir`; each result is kept as Parquet in the shared folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_workspace(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
