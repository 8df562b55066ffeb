"""From raw documents to packed training sequences.

``STAGES`` lists the steps. Each takes the session, the documents that the step before it kept and
the data folder, and returns documents in the same columns; the last one returns the pieces of
packed sequences. ``run`` applies them in order and writes every step's result before the next
one reads it, so lost executors cost at most the step at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from complaintlens.llm.decontamination import remove_contamination
from complaintlens.llm.language import UNDETERMINED, detect_language, train_language_model
from complaintlens.llm.line_duplicates import remove_repeated_lines
from complaintlens.llm.near_duplicates import near_duplicates
from complaintlens.llm.packing import pack_documents
from complaintlens.llm.reports import table, tokenizer_file
from complaintlens.sources.tables import materialize


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters, null and empty ones among them, and those in languages that no document is marked with."""
    found = detect_language(docs, train_language_model(docs.select("doc_id", "text", "lang")))
    return found.where((found.lang_pred != UNDETERMINED) & found.familiar).select(*docs.columns)


def fresh_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that repeat earlier ones; a document that loses all its text that way goes."""
    found = remove_repeated_lines(docs)
    return found.where("n_removed = 0 OR trim(text) <> ''").select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return docs.join(near_duplicates(docs, words=5, percent=80).where("kept").select("doc_id"), "doc_id", "left_semi")


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of benchmark items."""
    return remove_contamination(docs, table(spark, data_dir, "benchmark"))


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 ids."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=1, capacity=4096)


STAGES = [
    ("language", known_language),
    ("line duplicates", fresh_lines),
    ("near duplicates", one_of_each),
    ("decontamination", without_benchmarks),
    ("packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
