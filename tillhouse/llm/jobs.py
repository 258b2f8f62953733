"""Jobs that run the corpus operators with production parameters, each on a full table in ``data_dir``.

Jobs that train a model exclude a fixed fold of the documents from training and flag it as ``held_out``, so every run
also shows how the model performs on unseen texts.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.corpus import in_fold, read_table, repartition_single_file
from tillhouse.llm.decontamination import detect_contamination
from tillhouse.llm.exact_dedup import find_exact_duplicates
from tillhouse.llm.jaccard.join import find_similarity_components
from tillhouse.llm.language_id import identify_languages, train_dictionaries
from tillhouse.llm.language_model.scoring import score_texts, train_language_model
from tillhouse.llm.licenses.scan import scan_licenses, summarise_licenses
from tillhouse.llm.line_templates import drop_recurring_lines
from tillhouse.llm.packing.pieces import tokenise_into_pieces
from tillhouse.llm.packing.sequences import assemble_sequences, pack_pieces
from tillhouse.llm.toxicity.classifier import score_toxicity, train_toxicity
from tillhouse.sources.storage import materialize

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_single_file(read_table(spark, data_dir, "documents"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.75 on five-word shingles."""
    return find_similarity_components(read_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text, using a model trained on two thirds of the documents."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(3, 1)
    return _with_held_out_flag(
        identify_languages(docs, train_dictionaries(docs.filter(~held_out))), held_out
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents, keeping the first occurrence of each template."""
    return with_char_counts(drop_recurring_lines(read_documents(spark, data_dir)))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the latest document (largest id) in each group as kept."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), keep="largest"
    )


def sequence_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packing_layout(read_documents(spark, data_dir), tokenizer_dir)


def training_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the token ids and document start offsets of each training sequence."""
    return build_sequences(read_documents(spark, data_dir), tokenizer_dir)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, using a model trained on the labels of four fifths of the documents."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(5, 0)
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _with_held_out_flag(score_toxicity(docs, model), held_out)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences and rights reservations declared in each document."""
    return summarise_licenses(scan_licenses(read_documents(spark, data_dir)))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, allowing a few word substitutions."""
    return detect_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a language model trained on nine tenths of the documents."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(10, 0)
    model = train_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.train_tokens).cast("bigint").alias("train_tokens")
    scores = score_texts(docs, model)
    return _with_held_out_flag(
        scores.select(*scores.columns[:3], train_tokens, *scores.columns[3:]), held_out
    )


def build_packing_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences, replacing each piece's token ids with a checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    return pack_pieces(
        _tokenise_documents(docs, tokenizer_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids"),
        SEQUENCE_TOKENS,
    )


def build_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Build the sequences described by ``build_packing_layout``, with token ids. Texts are tokenised only once."""
    pieces = materialize(_tokenise_documents(docs, tokenizer_dir))
    return assemble_sequences(pieces, pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS))


def with_char_counts(cleaned_docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` for documents that had lines dropped."""
    return cleaned_docs.withColumn(
        "n_chars",
        F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars")),
    )


def _tokenise_documents(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenise_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )


def _with_held_out_flag(result: DataFrame, held_out: Column) -> DataFrame:
    return result.select("doc_id", held_out.alias("held_out"), *result.columns[1:])
