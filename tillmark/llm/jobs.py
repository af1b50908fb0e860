"""Corpus jobs with their production settings. Each takes a SparkSession and the input data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, octet_length, sha2

from tillmark.llm.chunk_recipes import find_exact_duplicates
from tillmark.llm.documents import resolve_tokenizer_path, text_or_empty
from tillmark.llm.groups import with_group_totals
from tillmark.llm.language_id import LanguageIdentifier
from tillmark.llm.lm_scoring import score_texts
from tillmark.llm.mixing import plan_mix
from tillmark.llm.near_duplicates import NearDuplicateDetector
from tillmark.llm.packing import tokenize_and_split, pack_pieces
from tillmark.llm.paragraph_sketch import fingerprint
from tillmark.llm.repeated_spans import remove_repeats
from tillmark.llm.token_counts import count_tokens, read_piece_scores
from tillmark.llm.warc import read_records, write_archive
from tillmark.sources.storage import Scratch, materialize
from tillmark.sources.tables import read_raw_table

PACKING_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
COUNTING_VOCABULARY = "piece_bpe_32k.model"
MIX_CONFIG = {"weights": (3, 1, 2), "share": 1.5, "max_repeats": 2}
PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_table(spark, data_dir, "documents")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document belongs to `fold`, using the CRC-32 of its string ID modulo `num_folds`."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def build_checksummed_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents, split them into pieces, and add a CRC-32 of each piece's token IDs."""
    pieces = tokenize_and_split(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), EOS_TOKEN_ID
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def packing_manifest(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's position in the packed training sequences, with a checksum in place of its token IDs."""
    pieces = build_checksummed_pieces(_read_documents(spark, data_dir), tokenizer_dir)
    return pack_pieces(pieces.drop("ids")).select(*PIECE_COLUMNS)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained ID and the size of each document's exact-duplicate group."""
    return find_exact_duplicates(
        _read_documents(spark, data_dir), text_sha256=sha2(text_or_empty(), 256)
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words and tokens in each document, for budgeting a training run."""
    piece_scores = read_piece_scores(
        resolve_tokenizer_path(COUNTING_VOCABULARY, tokenizer_dir)
    )
    return count_tokens(_read_documents(spark, data_dir), piece_scores)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with models trained on 6/7 of the corpus. Low likelihood indicates low-quality text."""
    return score_texts(_read_documents(spark, data_dir), held_out=in_fold(2, 7))


def archive_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write pages to a WARC archive, read it back, and report each record's resolved payload size and digest."""
    folder = folder or Scratch(spark, "archive").path
    records = read_records(
        write_archive(read_raw_table(spark, data_dir, "pages"), folder), folder
    )
    payload_stats = octet_length("payload").cast("bigint").alias("bytes"), sha2(
        "payload", 256
    ).alias("sha256")
    records = materialize(
        records.select("page_id", "record_type", "refers_to", "digest", *payload_stats)
    )
    # Revisit records have no payload, so take the size and hash from the response record with the same digest.
    payload_aggs = {
        "payload_bytes": (F.max, "bytes"),
        "payload_digest": (F.max, "sha256"),
    }
    resolved = with_group_totals(records, "digest", ["page_id"], **payload_aggs)
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document fingerprints, to be stored for detecting changed paragraphs in the next crawl."""
    return _read_documents(spark, data_dir).select(
        "doc_id", fingerprint("text").alias("fingerprint")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document repeats earlier spans of 100+ bytes, and the digest of the remaining text."""
    return remove_repeats(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the retained representative."""
    return NearDuplicateDetector().classes(_read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a weighted mix of sources."""
    return plan_mix(_read_documents(spark, data_dir), **MIX_CONFIG)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds and holding out the rest to measure accuracy."""
    held_out = in_fold(1, 3).eqNullSafe(True)
    predictions = LanguageIdentifier().identify(
        _read_documents(spark, data_dir), learn_from=~held_out
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


JOBS = {
    job.__name__: job
    for job in (
        document_languages,
        exact_copies,
        near_copies,
        repeated_passages,
        document_fingerprints,
        language_model_scores,
        unigram_token_counts,
        source_mix,
        packing_manifest,
        archive_pages,
    )
}
