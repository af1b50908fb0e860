"""Five-stage pipeline from raw documents to packed training sequences, materialised between stages.

Each stage takes the Spark session, the documents and the data directory. All but the last preserve the
document schema; documents upsampled by the mixing stage appear as duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from tillmark.llm.chunk_recipes import deduplicate_texts
from tillmark.llm.jobs import MIX_CONFIG, PIECE_COLUMNS, build_checksummed_pieces
from tillmark.llm.language_id import LanguageIdentifier
from tillmark.llm.mixing import mix_documents
from tillmark.llm.near_duplicates import NearDuplicateDetector
from tillmark.llm.packing import pack_pieces
from tillmark.sources.storage import Scratch, stage_scope
from tillmark.sources.tables import read_raw_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that match none of the corpus languages or contain no letters."""
    return LanguageIdentifier().drop_rejected(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text match."""
    return deduplicate_texts(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster."""
    return NearDuplicateDetector().drop(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count."""
    return mix_documents(docs, **MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents, returning each piece with its token IDs, sequence and offset."""
    return pack_pieces(build_checksummed_pieces(docs)).select(*PIECE_COLUMNS, "ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, freeing each stage's intermediate data once its output is written."""
    docs = read_raw_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        output_dir = Scratch(spark, name)
        with stage_scope():
            result = stage(spark, docs, sf_dir)
            result.write.parquet(output_dir.path, mode="append")
        if previous_dir:
            previous_dir.discard()
        docs = spark.read.schema(result.schema).parquet(output_dir.path)
        previous_dir = output_dir
    return docs
