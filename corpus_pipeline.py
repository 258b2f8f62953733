"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the previous stage's output and ``sf_dir``, the directory containing the ``labels`` and
``benchmark`` tables. All stages but the last return the ``documents`` schema and drop any extra columns. Documents
with null or empty text are kept throughout. From the second stage on, rows with a null id are dropped and rows are
deduplicated by id, keeping the maximum text value. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.corpus import read_table
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.jaccard.join import drop_near_duplicates
from tillhouse.llm.jobs import build_packing_layout, read_documents, with_char_counts
from tillhouse.llm.line_templates import TemplateTreeConfig, drop_recurring_lines
from tillhouse.llm.toxicity.classifier import drop_toxic, train_toxicity
from tillhouse.sources.storage import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop every document it flags."""
    return drop_toxic(
        docs.select(COLUMNS), train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that match recurring templates and drop documents left blank as a result.

    Passages shared by only a few documents are deferred to the next stage. Removing them here would prevent
    near-duplicates from being detected, leaving the rest of their text in the corpus.
    """
    return _remove_recurring_lines(
        docs, TemplateTreeConfig(passage_documents=TemplateTreeConfig.min_documents)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near-duplicates.

    Passages still shared by the remaining documents are kept only in the first document that contains them.
    """
    return _remove_recurring_lines(
        drop_near_duplicates(docs.select(COLUMNS)), TemplateTreeConfig()
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(
        docs.select(COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each chunk a position in a training sequence."""
    return build_packing_layout(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage for the next stage to read."""
    return _apply_stages(STAGES, spark, sf_dir)


def clean_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages except packing. ``tillhouse.llm.jobs.build_sequences`` converts the result to token ids."""
    return _apply_stages(STAGES[:-1], spark, sf_dir)


def _remove_recurring_lines(
    docs: DataFrame, tree_config: TemplateTreeConfig
) -> DataFrame:
    cleaned_df = with_char_counts(
        drop_recurring_lines(docs.select(COLUMNS), tree_config)
    )
    return cleaned_df.filter(
        (F.col("n_dropped") == 0) | F.col("text").rlike(r"\S")
    ).select(COLUMNS)


def _apply_stages(stages: list[tuple], spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_documents(spark, sf_dir)
    for _, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
